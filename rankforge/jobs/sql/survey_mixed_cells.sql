-- One (score_id, col_index, value) cell per non-null cell of five mixed-type columns, as double.
SELECT * FROM (
  SELECT score_id, 0 AS col_index, CAST(CAST(weight_kg AS VARCHAR) AS DOUBLE) AS value FROM panda_scores
  UNION ALL SELECT score_id, 1, CAST(bamboo_g AS DOUBLE) FROM panda_scores
  UNION ALL SELECT score_id, 2, CAST(keeper_rating AS DOUBLE) FROM panda_scores
  UNION ALL SELECT score_id, 3, CAST(regexp_replace(girth_cm, '^\s+|\s+$', '', 'g') AS DOUBLE) FROM panda_scores
  UNION ALL SELECT score_id, 4, calmness FROM panda_scores
) WHERE value IS NOT NULL
