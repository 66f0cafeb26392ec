-- Lower median and median absolute deviation of each attribute over finite values.
WITH firsts AS (
  SELECT * FROM attribute_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
),
clean AS (
  SELECT reading_id, panda_id, lower(regexp_replace(attribute, '^\s+|\s+$', '', 'g')) AS attribute,
         value, read_at, ingested_at
  FROM firsts WHERE attribute IS NOT NULL AND value IS NOT NULL
),
finite AS (SELECT attribute, value FROM clean WHERE isfinite(value)),
ranked AS (
  SELECT attribute, value, row_number() OVER (PARTITION BY attribute ORDER BY value) AS rank,
         count(*) OVER (PARTITION BY attribute) AS n
  FROM finite
),
med AS (SELECT attribute, n, value AS median FROM ranked WHERE rank = (n + 1) // 2),
dev AS (
  SELECT f.attribute, abs(f.value - m.median) AS d,
         row_number() OVER (PARTITION BY f.attribute ORDER BY abs(f.value - m.median)) AS rank, m.n
  FROM finite f JOIN med m USING (attribute)
)
SELECT m.attribute, m.n, m.median, d.d AS mad
FROM med m JOIN dev d ON d.attribute = m.attribute AND d.rank = (m.n + 1) // 2
