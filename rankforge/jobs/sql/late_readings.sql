-- Per UTC day of read_at: readings, readings more than a day late and the largest delay in seconds.
WITH firsts AS (
  SELECT * FROM attribute_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
)
SELECT CAST(read_at AS DATE) AS day, count(*) AS n_readings,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(read_at) > 86400000000) AS n_late,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(read_at)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM firsts GROUP BY 1
