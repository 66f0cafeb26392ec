-- Ascending position of every non-null survey cell of four double measures, ties by score_id.
WITH cells AS (
  SELECT score_id, 'calmness' AS col_name, calmness AS value FROM panda_scores
  UNION ALL SELECT score_id, 'playfulness', playfulness FROM panda_scores
  UNION ALL SELECT score_id, 'coat_softness', coat_softness FROM panda_scores
  UNION ALL SELECT score_id, 'appetite', appetite FROM panda_scores
)
SELECT score_id, col_name, value,
       row_number() OVER (PARTITION BY col_name ORDER BY value, score_id) AS position
FROM cells WHERE value IS NOT NULL
