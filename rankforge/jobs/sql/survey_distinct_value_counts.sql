-- Non-null and distinct value counts of every survey measure.
WITH cells AS (
  SELECT 0 AS col_index, 'calmness' AS col_name, calmness AS value FROM panda_scores
  UNION ALL SELECT 1, 'playfulness', playfulness FROM panda_scores
  UNION ALL SELECT 2, 'coat_softness', coat_softness FROM panda_scores
  UNION ALL SELECT 3, 'appetite', appetite FROM panda_scores
  UNION ALL SELECT 4, 'weight_kg', CAST(CAST(weight_kg AS VARCHAR) AS DOUBLE) FROM panda_scores
  UNION ALL SELECT 5, 'bamboo_g', CAST(bamboo_g AS DOUBLE) FROM panda_scores
  UNION ALL SELECT 6, 'keeper_rating', CAST(keeper_rating AS DOUBLE) FROM panda_scores
  UNION ALL SELECT 7, 'girth_cm', CAST(regexp_replace(girth_cm, '^\s+|\s+$', '', 'g') AS DOUBLE) FROM panda_scores
)
SELECT col_index, col_name, count(value) AS n_non_null,
       count(DISTINCT CASE WHEN value = 0 THEN 0.0 ELSE value END) AS n_distinct
FROM cells GROUP BY col_index, col_name
