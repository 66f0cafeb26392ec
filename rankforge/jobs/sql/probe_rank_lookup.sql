-- Readings below and at or below each probe value, per attribute.
WITH firsts AS (
  SELECT * FROM attribute_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
),
clean AS (
  SELECT reading_id, panda_id, lower(regexp_replace(attribute, '^\s+|\s+$', '', 'g')) AS attribute,
         value, read_at, ingested_at
  FROM firsts WHERE attribute IS NOT NULL AND value IS NOT NULL
),
probes AS (SELECT unnest([0.0, 1.0, 10.0, 37.5, 100.0, 1000.0]::DOUBLE[]) AS probe)
SELECT attribute, probe,
       count(*) FILTER (WHERE value < probe) AS n_below,
       count(*) FILTER (WHERE value <= probe) AS n_at_or_below,
       count(*) AS n_total
FROM clean CROSS JOIN probes GROUP BY attribute, probe
