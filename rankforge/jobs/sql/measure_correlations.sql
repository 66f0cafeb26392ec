-- Spearman's coefficient of each two measures over the surveys that have all of them.
WITH typed AS (
  SELECT score_id, calmness, playfulness, coat_softness, appetite,
         CAST(CAST(weight_kg AS VARCHAR) AS DOUBLE) AS weight_kg, CAST(bamboo_g AS DOUBLE) AS bamboo_g,
         CAST(keeper_rating AS DOUBLE) AS keeper_rating,
         CAST(regexp_replace(girth_cm, '^\s+|\s+$', '', 'g') AS DOUBLE) AS girth_cm
  FROM panda_scores
),
cells AS (
  SELECT score_id, c.i, CASE WHEN c.v = 0 THEN 0.0 ELSE c.v END AS v
  FROM typed, unnest([
    {'i': 0, 'v': calmness}, {'i': 1, 'v': playfulness}, {'i': 2, 'v': coat_softness}, {'i': 3, 'v': appetite},
    {'i': 4, 'v': weight_kg}, {'i': 5, 'v': bamboo_g}, {'i': 6, 'v': keeper_rating}, {'i': 7, 'v': girth_cm}
  ]) AS u(c)
  WHERE calmness + playfulness + coat_softness + appetite + weight_kg + bamboo_g + keeper_rating + girth_cm IS NOT NULL
),
ranks AS (
  SELECT score_id, i, rank() OVER (PARTITION BY i ORDER BY v) + (count(*) OVER (PARTITION BY i, v) - 1) / 2.0 AS r
  FROM cells
),
names AS (
  SELECT unnest(range(8)) AS i, unnest(['calmness', 'playfulness', 'coat_softness', 'appetite', 'weight_kg',
                                        'bamboo_g', 'keeper_rating', 'girth_cm']) AS name
)
SELECT na.name AS col_a, nb.name AS col_b, count(*) AS n,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS rho
FROM ranks a JOIN ranks b ON a.score_id = b.score_id AND a.i < b.i
JOIN names na ON na.i = a.i JOIN names nb ON nb.i = b.i
GROUP BY na.name, nb.name
