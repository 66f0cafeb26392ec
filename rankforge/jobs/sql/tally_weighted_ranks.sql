-- Ranks 1, 2, 100, 10^4, 10^6 and 5 * 10^7 of each attribute's tallies, a value counting freq times.
WITH tallies AS (
  SELECT batch_id, lower(regexp_replace(attribute, '^\s+|\s+$', '', 'g')) AS attribute,
         CASE WHEN value = 0 THEN 0.0 ELSE value END AS value, freq
  FROM score_tallies WHERE attribute IS NOT NULL AND value IS NOT NULL AND freq >= 1
),
merged AS (SELECT attribute, value, sum(freq) AS w FROM tallies GROUP BY 1, 2),
cum AS (
  SELECT attribute, value, w, sum(w) OVER (PARTITION BY attribute ORDER BY value ROWS UNBOUNDED PRECEDING) AS upto
  FROM merged
),
ranks AS (SELECT unnest([1, 2, 100, 10000, 1000000, 50000000]) AS rank)
SELECT attribute, CAST(rank AS BIGINT) AS rank, value FROM cum JOIN ranks ON rank > upto - w AND rank <= upto
