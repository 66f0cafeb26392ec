-- Ranks 1, 8, 1000 and 20000000 of every survey measure gathered into a list ordered by rank.
WITH cells AS (
  SELECT 0 AS col_index, 'calmness' AS col_name, calmness AS value FROM panda_scores
  UNION ALL SELECT 1, 'playfulness', playfulness FROM panda_scores
  UNION ALL SELECT 2, 'coat_softness', coat_softness FROM panda_scores
  UNION ALL SELECT 3, 'appetite', appetite FROM panda_scores
  UNION ALL SELECT 4, 'weight_kg', CAST(CAST(weight_kg AS VARCHAR) AS DOUBLE) FROM panda_scores
  UNION ALL SELECT 5, 'bamboo_g', CAST(bamboo_g AS DOUBLE) FROM panda_scores
  UNION ALL SELECT 6, 'keeper_rating', CAST(keeper_rating AS DOUBLE) FROM panda_scores
  UNION ALL SELECT 7, 'girth_cm', CAST(regexp_replace(girth_cm, '^\s+|\s+$', '', 'g') AS DOUBLE) FROM panda_scores
),
ranked AS (
  SELECT col_index, col_name, value,
         row_number() OVER (PARTITION BY col_index ORDER BY value) AS rank
  FROM cells WHERE value IS NOT NULL
)
SELECT col_index, col_name, list(value ORDER BY rank) AS "values"
FROM ranked WHERE rank IN (1, 8, 1000, 20000000)
GROUP BY col_index, col_name
