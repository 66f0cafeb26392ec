-- One (score_id, col_index, value) cell per non-null double measure of every survey row.
SELECT * FROM (
  SELECT score_id, 0 AS col_index, calmness AS value FROM panda_scores
  UNION ALL SELECT score_id, 1, playfulness FROM panda_scores
  UNION ALL SELECT score_id, 2, coat_softness FROM panda_scores
  UNION ALL SELECT score_id, 3, appetite FROM panda_scores
) WHERE value IS NOT NULL
