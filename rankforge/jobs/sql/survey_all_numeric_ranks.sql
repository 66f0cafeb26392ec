-- Ranks 1, 8 and 1000 of every numeric column of the survey table, in table order.
WITH cells AS (
  SELECT 0 AS col_index, 'score_id' AS col_name, CAST(score_id AS DOUBLE) AS value FROM panda_scores
  UNION ALL SELECT 1, 'panda_id', CAST(panda_id AS DOUBLE) FROM panda_scores
  UNION ALL SELECT 2, 'calmness', calmness FROM panda_scores
  UNION ALL SELECT 3, 'playfulness', playfulness FROM panda_scores
  UNION ALL SELECT 4, 'coat_softness', coat_softness FROM panda_scores
  UNION ALL SELECT 5, 'appetite', appetite FROM panda_scores
  UNION ALL SELECT 6, 'weight_kg', CAST(CAST(weight_kg AS VARCHAR) AS DOUBLE) FROM panda_scores
  UNION ALL SELECT 7, 'bamboo_g', CAST(bamboo_g AS DOUBLE) FROM panda_scores
  UNION ALL SELECT 8, 'keeper_rating', CAST(keeper_rating AS DOUBLE) FROM panda_scores
),
ranked AS (
  SELECT col_index, col_name, value, row_number() OVER (PARTITION BY col_index ORDER BY value) AS rank
  FROM cells WHERE value IS NOT NULL
)
SELECT col_index, col_name, CAST(rank AS BIGINT) AS rank, value FROM ranked WHERE rank IN (1, 8, 1000)
