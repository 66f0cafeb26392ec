-- Total count and contributing batches per attribute and value over all tallies.
WITH tallies AS (
  SELECT batch_id, lower(regexp_replace(attribute, '^\s+|\s+$', '', 'g')) AS attribute,
         CASE WHEN value = 0 THEN 0.0 ELSE value END AS value, freq
  FROM score_tallies WHERE attribute IS NOT NULL AND value IS NOT NULL AND freq >= 1
)
SELECT attribute, value, CAST(sum(freq) AS BIGINT) AS total_freq, count(DISTINCT batch_id) AS n_batches
FROM tallies GROUP BY 1, 2
