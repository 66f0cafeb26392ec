-- Ranks 1, 2, 3, 100, 10000 and 1000000 of the reading values of each attribute.
WITH firsts AS (
  SELECT * FROM attribute_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
),
clean AS (
  SELECT reading_id, panda_id, lower(regexp_replace(attribute, '^\s+|\s+$', '', 'g')) AS attribute,
         value, read_at, ingested_at
  FROM firsts WHERE attribute IS NOT NULL AND value IS NOT NULL
),
ranked AS (SELECT attribute, value, row_number() OVER (PARTITION BY attribute ORDER BY value) AS rank FROM clean)
SELECT attribute, CAST(rank AS BIGINT) AS rank, value FROM ranked WHERE rank IN (1, 2, 3, 100, 10000, 1000000)
