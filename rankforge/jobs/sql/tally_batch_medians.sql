-- Weighted lower median of each attribute within each tally batch.
WITH tallies AS (
  SELECT batch_id, lower(regexp_replace(attribute, '^\s+|\s+$', '', 'g')) AS attribute,
         CASE WHEN value = 0 THEN 0.0 ELSE value END AS value, freq
  FROM score_tallies WHERE attribute IS NOT NULL AND value IS NOT NULL AND freq >= 1
),
merged AS (SELECT batch_id, attribute, value, sum(freq) AS w FROM tallies GROUP BY 1, 2, 3),
cum AS (
  SELECT batch_id, attribute, value, w,
         sum(w) OVER (PARTITION BY batch_id, attribute ORDER BY value ROWS UNBOUNDED PRECEDING) AS upto,
         sum(w) OVER (PARTITION BY batch_id, attribute) AS total
  FROM merged
)
SELECT batch_id, attribute, CAST(total AS BIGINT) AS total_freq, value AS median FROM cum
WHERE (total + 1) // 2 > upto - w AND (total + 1) // 2 <= upto
