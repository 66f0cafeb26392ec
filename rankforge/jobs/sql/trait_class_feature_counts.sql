-- Training vectors of each class with each feature active.
WITH train AS (
  SELECT vector_id, CAST(label AS INTEGER) AS label, features FROM trait_vectors
  WHERE label IS NOT NULL AND label >= 0 AND label = floor(label)
    AND features IS NOT NULL AND features.size = 512
),
act AS (SELECT label, unnest(features.indices) AS feature, unnest(features."values") AS v FROM train)
SELECT label, feature, count(*) AS n FROM act WHERE v <> 0 GROUP BY 1, 2
