-- The three largest reading values of every animal and attribute.
WITH firsts AS (
  SELECT * FROM attribute_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
),
clean AS (
  SELECT reading_id, panda_id, lower(regexp_replace(attribute, '^\s+|\s+$', '', 'g')) AS attribute,
         value, read_at, ingested_at
  FROM firsts WHERE attribute IS NOT NULL AND value IS NOT NULL
),
ranked AS (
  SELECT panda_id, attribute, value,
         row_number() OVER (PARTITION BY panda_id, attribute ORDER BY value DESC) AS rank
  FROM clean WHERE panda_id IS NOT NULL
)
SELECT panda_id, attribute, CAST(rank AS BIGINT) AS rank, value FROM ranked WHERE rank <= 3
