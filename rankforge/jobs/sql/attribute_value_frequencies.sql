-- Reading count per attribute and distinct value.
WITH firsts AS (
  SELECT * FROM attribute_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
),
clean AS (
  SELECT reading_id, panda_id, lower(regexp_replace(attribute, '^\s+|\s+$', '', 'g')) AS attribute,
         value, read_at, ingested_at
  FROM firsts WHERE attribute IS NOT NULL AND value IS NOT NULL
)
SELECT attribute, CASE WHEN value = 0 THEN 0.0 ELSE value END AS value, count(*) AS freq
FROM clean GROUP BY attribute, CASE WHEN value = 0 THEN 0.0 ELSE value END
