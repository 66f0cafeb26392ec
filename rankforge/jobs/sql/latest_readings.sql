-- Each animal's newest reading per attribute, ties by the larger reading_id.
WITH firsts AS (
  SELECT * FROM attribute_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
),
clean AS (
  SELECT reading_id, panda_id, lower(regexp_replace(attribute, '^\s+|\s+$', '', 'g')) AS attribute,
         value, read_at, ingested_at
  FROM firsts WHERE attribute IS NOT NULL AND value IS NOT NULL
)
SELECT panda_id, attribute, value, read_at, reading_id FROM clean WHERE panda_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY panda_id, attribute ORDER BY read_at DESC, reading_id DESC) = 1
