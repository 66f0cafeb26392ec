-- Exact quartiles (ranks ceil(N/4) and ceil(3N/4)) of every survey measure and their difference.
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
         row_number() OVER (PARTITION BY col_index ORDER BY value) AS rank,
         count(*) OVER (PARTITION BY col_index) AS n
  FROM cells WHERE value IS NOT NULL
)
SELECT col_index, col_name, any_value(n) AS n,
       max(CASE WHEN rank = ceil(n / 4.0) THEN value END) AS q1,
       max(CASE WHEN rank = ceil(3 * n / 4.0) THEN value END) AS q3,
       max(CASE WHEN rank = ceil(3 * n / 4.0) THEN value END)
         - max(CASE WHEN rank = ceil(n / 4.0) THEN value END) AS iqr
FROM ranked GROUP BY col_index, col_name
