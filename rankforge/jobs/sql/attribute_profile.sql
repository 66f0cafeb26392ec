-- Per attribute: readings, null, NaN and sentinel counts, smallest and largest value.
WITH firsts AS (
  SELECT * FROM attribute_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
),
clean AS (
  SELECT lower(regexp_replace(attribute, '^\s+|\s+$', '', 'g')) AS attribute, value
  FROM firsts WHERE attribute IS NOT NULL
)
SELECT attribute, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(*) FILTER (WHERE isnan(value)) AS n_nan, count(*) FILTER (WHERE value = -999) AS n_sentinel,
       min(value) AS min_value, max(value) AS max_value
FROM clean GROUP BY attribute
