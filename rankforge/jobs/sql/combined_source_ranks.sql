-- Ranks 1, 1000, 10^6 and 10^8 per attribute over readings and tallies as one weighted multiset.
WITH firsts AS (
  SELECT * FROM attribute_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
),
clean AS (
  SELECT reading_id, panda_id, lower(regexp_replace(attribute, '^\s+|\s+$', '', 'g')) AS attribute,
         value, read_at, ingested_at
  FROM firsts WHERE attribute IS NOT NULL AND value IS NOT NULL
),
tallies AS (
  SELECT lower(regexp_replace(attribute, '^\s+|\s+$', '', 'g')) AS attribute, value, freq AS w
  FROM score_tallies WHERE attribute IS NOT NULL AND value IS NOT NULL AND freq >= 1
),
both_sources AS (
  SELECT attribute, CASE WHEN value = 0 THEN 0.0 ELSE value END AS value, sum(w) AS w FROM (
    SELECT attribute, value, 1 AS w FROM clean UNION ALL SELECT attribute, value, w FROM tallies)
  GROUP BY 1, 2
),
cum AS (
  SELECT attribute, value, w,
         sum(w) OVER (PARTITION BY attribute ORDER BY value ROWS UNBOUNDED PRECEDING) AS upto
  FROM both_sources
),
ranks AS (SELECT unnest([1, 1000, 1000000, 100000000]) AS rank)
SELECT attribute, CAST(rank AS BIGINT) AS rank, value FROM cum JOIN ranks ON rank > upto - w AND rank <= upto
