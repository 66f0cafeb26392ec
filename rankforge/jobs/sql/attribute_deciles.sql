-- Exact deciles q = 1..9 of each attribute at ranks ceil(q * N / 10).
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
  SELECT attribute, value, row_number() OVER (PARTITION BY attribute ORDER BY value) AS rank,
         count(*) OVER (PARTITION BY attribute) AS n
  FROM clean
),
qs AS (SELECT unnest(range(1, 10)) AS q)
SELECT attribute, CAST(q AS INTEGER) AS q, CAST(rank AS BIGINT) AS rank, value
FROM ranked JOIN qs ON rank = (q * n + 9) // 10
