-- Ranks 1, 2, 10, 1000 and 20000 of every animal's heart rates.
WITH firsts AS (
  SELECT * FROM attribute_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
),
clean AS (
  SELECT reading_id, panda_id, lower(regexp_replace(attribute, '^\s+|\s+$', '', 'g')) AS attribute,
         value, read_at, ingested_at
  FROM firsts WHERE attribute IS NOT NULL AND value IS NOT NULL
),
ranked AS (
  SELECT panda_id, value, row_number() OVER (PARTITION BY panda_id ORDER BY value) AS rank
  FROM clean WHERE attribute = 'heart_rate' AND panda_id IS NOT NULL
)
SELECT panda_id, CAST(rank AS BIGINT) AS rank, value FROM ranked WHERE rank IN (1, 2, 10, 1000, 20000)
