-- Ranks 1, 10 and 100 of first-arrival reading values per reserve and attribute.
WITH firsts AS (
  SELECT * FROM attribute_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
),
clean AS (
  SELECT panda_id, lower(regexp_replace(attribute, '^\s+|\s+$', '', 'g')) AS attribute, value
  FROM firsts WHERE attribute IS NOT NULL AND value IS NOT NULL AND panda_id IS NOT NULL
),
located AS (
  SELECT r.reserve_id, r.reserve_name, c.attribute, c.value
  FROM clean c JOIN pandas p ON c.panda_id = p.panda_id JOIN reserves r ON p.reserve_id = r.reserve_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY reserve_id, attribute ORDER BY value) AS rank FROM located
)
SELECT reserve_id, reserve_name, attribute, CAST(rank AS BIGINT) AS rank, value FROM ranked WHERE rank IN (1, 10, 100)
