-- The first arrival of every reading_id, all columns unchanged.
SELECT reading_id, panda_id, attribute, value, source, read_at, ingested_at FROM attribute_readings
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
