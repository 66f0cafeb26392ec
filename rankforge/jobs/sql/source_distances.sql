-- Largest gap between the shares of readings at or below a value, for each two sources of an attribute.
WITH firsts AS (
  SELECT * FROM attribute_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
),
clean AS (
  SELECT lower(regexp_replace(attribute, '^\s+|\s+$', '', 'g')) AS attribute, source,
         CASE WHEN value = 0 THEN 0.0 ELSE value END AS value
  FROM firsts WHERE attribute IS NOT NULL AND value IS NOT NULL
),
totals AS (SELECT attribute, source, count(*) AS n FROM clean GROUP BY ALL),
grid AS (
  SELECT v.attribute, v.value, t.source, t.n
  FROM (SELECT DISTINCT attribute, value FROM clean) v JOIN totals t USING (attribute)
),
counts AS (SELECT attribute, source, value, count(*) AS k FROM clean GROUP BY ALL),
shares AS (
  SELECT g.attribute, g.source, g.value, g.n,
         coalesce(sum(c.k) OVER (PARTITION BY g.attribute, g.source ORDER BY g.value), 0) / g.n AS share
  FROM grid g LEFT JOIN counts c
    ON c.attribute = g.attribute AND c.source = g.source AND c.value = g.value
)
SELECT a.attribute, a.source AS source_a, b.source AS source_b, any_value(a.n) AS n_a, any_value(b.n) AS n_b,
       max(abs(a.share - b.share)) AS distance
FROM shares a JOIN shares b ON a.attribute = b.attribute AND a.value = b.value AND a.source < b.source
GROUP BY ALL
