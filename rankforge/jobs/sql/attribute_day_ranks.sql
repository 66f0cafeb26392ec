-- Ranks 1, 10, 100 and the lower median's of each attribute and UTC day of read_at, over the
-- readings that arrived less than two hours after the day's end.
WITH firsts AS (
  SELECT * FROM attribute_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
),
clean AS (
  SELECT lower(regexp_replace(attribute, '^\s+|\s+$', '', 'g')) AS attribute, value,
         CAST(date_trunc('day', read_at) AS TIMESTAMP) AS window_start, ingested_at
  FROM firsts WHERE attribute IS NOT NULL AND value IS NOT NULL
),
ranked AS (
  SELECT attribute, window_start, value,
         row_number() OVER (PARTITION BY attribute, window_start ORDER BY value) AS rank,
         count(*) OVER (PARTITION BY attribute, window_start) AS n
  FROM clean WHERE ingested_at < window_start + INTERVAL 26 HOUR
)
SELECT attribute, window_start, rank, value, n FROM ranked
WHERE rank IN (1, 10, 100) OR rank = (n + 1) // 2
