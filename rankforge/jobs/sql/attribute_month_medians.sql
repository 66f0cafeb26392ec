-- Lower median of each attribute per UTC calendar month of read_at.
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
  SELECT attribute, CAST(date_trunc('month', read_at) AS DATE) AS month, value,
         row_number() OVER (PARTITION BY attribute, date_trunc('month', read_at) ORDER BY value) AS rank,
         count(*) OVER (PARTITION BY attribute, date_trunc('month', read_at)) AS n
  FROM clean
)
SELECT attribute, month, n, value AS median FROM ranked WHERE rank = (n + 1) // 2
