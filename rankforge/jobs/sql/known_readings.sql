-- For each survey, the newest reading of every attribute that had been taken and had arrived by then.
WITH firsts AS (
  SELECT * FROM attribute_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
),
clean AS (
  SELECT reading_id, panda_id, lower(regexp_replace(attribute, '^\s+|\s+$', '', 'g')) AS attribute, value, read_at, ingested_at
  FROM firsts WHERE attribute IS NOT NULL AND value IS NOT NULL
),
surveys AS (SELECT row_number() OVER () AS row_no, score_id, panda_id, surveyed_at FROM panda_scores)
SELECT score_id, attribute, reading_id, value, read_at
FROM surveys JOIN clean USING (panda_id)
WHERE read_at <= surveyed_at AND ingested_at <= surveyed_at
QUALIFY row_number() OVER (PARTITION BY row_no, attribute ORDER BY read_at DESC, reading_id DESC) = 1
