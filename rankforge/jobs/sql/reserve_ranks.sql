-- Ranks 1, 10 and 100 of four survey measures within each reserve.
WITH located AS (
  SELECT r.reserve_id, r.reserve_name, s.calmness, s.playfulness, s.coat_softness, s.appetite
  FROM panda_scores s JOIN pandas p ON s.panda_id = p.panda_id
  JOIN reserves r ON p.reserve_id = r.reserve_id
),
cells AS (
  SELECT reserve_id, reserve_name, 'calmness' AS col_name, calmness AS value FROM located
  UNION ALL SELECT reserve_id, reserve_name, 'playfulness', playfulness FROM located
  UNION ALL SELECT reserve_id, reserve_name, 'coat_softness', coat_softness FROM located
  UNION ALL SELECT reserve_id, reserve_name, 'appetite', appetite FROM located
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY reserve_id, col_name ORDER BY value) AS rank
  FROM cells WHERE value IS NOT NULL
)
SELECT reserve_id, reserve_name, col_name, CAST(rank AS BIGINT) AS rank, value
FROM ranked WHERE rank IN (1, 10, 100)
