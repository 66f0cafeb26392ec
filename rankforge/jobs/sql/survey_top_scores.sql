-- The five survey rows with the largest value of each measure, ties by score_id.
WITH cells AS (
  SELECT score_id, panda_id, 'calmness' AS col_name, calmness AS value FROM panda_scores
  UNION ALL SELECT score_id, panda_id, 'playfulness', playfulness FROM panda_scores
  UNION ALL SELECT score_id, panda_id, 'coat_softness', coat_softness FROM panda_scores
  UNION ALL SELECT score_id, panda_id, 'appetite', appetite FROM panda_scores
  UNION ALL SELECT score_id, panda_id, 'weight_kg', CAST(CAST(weight_kg AS VARCHAR) AS DOUBLE) FROM panda_scores
  UNION ALL SELECT score_id, panda_id, 'bamboo_g', CAST(bamboo_g AS DOUBLE) FROM panda_scores
  UNION ALL SELECT score_id, panda_id, 'keeper_rating', CAST(keeper_rating AS DOUBLE) FROM panda_scores
  UNION ALL SELECT score_id, panda_id, 'girth_cm', CAST(regexp_replace(girth_cm, '^\s+|\s+$', '', 'g') AS DOUBLE) FROM panda_scores
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY col_name ORDER BY value DESC, score_id) AS rank
  FROM cells WHERE value IS NOT NULL
)
SELECT col_name, CAST(rank AS INTEGER) AS rank, score_id, panda_id, value FROM ranked WHERE rank <= 5
