-- Readings more than 3.5 scaled median absolute deviations away from their attribute's median.
WITH firsts AS (
  SELECT * FROM attribute_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
),
clean AS (
  SELECT reading_id, panda_id, lower(regexp_replace(attribute, '^\s+|\s+$', '', 'g')) AS attribute, value
  FROM firsts WHERE attribute IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
),
finite AS (SELECT attribute, value FROM clean WHERE isfinite(value)),
med AS (
  SELECT attribute, value AS median FROM finite
  QUALIFY row_number() OVER (PARTITION BY attribute ORDER BY value)
        = (count(*) OVER (PARTITION BY attribute) + 1) // 2
),
dev AS (
  SELECT f.attribute, m.median, abs(f.value - m.median) AS mad FROM finite f JOIN med m USING (attribute)
  QUALIFY row_number() OVER (PARTITION BY f.attribute ORDER BY abs(f.value - m.median))
        = (count(*) OVER (PARTITION BY f.attribute) + 1) // 2
),
rated AS (
  SELECT c.*, CASE WHEN c.value = d.median THEN 0.0
                   WHEN isinf(c.value) THEN c.value
                   WHEN d.mad = 0 THEN sign(c.value - d.median) * 'inf'::DOUBLE
                   ELSE 0.6745 * (c.value - d.median) / d.mad END AS score
  FROM clean c JOIN dev d USING (attribute)
)
SELECT reading_id, panda_id, attribute, value, score FROM rated WHERE abs(score) > 3.5
