-- One row per non-zero stored entry of every trait vector.
SELECT vector_id, label, feature FROM (
  SELECT vector_id, label, unnest(features.indices) AS feature, unnest(features."values") AS v
  FROM trait_vectors WHERE features IS NOT NULL)
WHERE v <> 0
