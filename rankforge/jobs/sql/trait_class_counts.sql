-- Training vectors per class.
WITH train AS (
  SELECT vector_id, CAST(label AS INTEGER) AS label, features FROM trait_vectors
  WHERE label IS NOT NULL AND label >= 0 AND label = floor(label)
    AND features IS NOT NULL AND features.size = 512
)
SELECT label, count(*) AS n FROM train GROUP BY label
