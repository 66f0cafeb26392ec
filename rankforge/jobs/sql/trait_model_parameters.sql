-- Bernoulli naive Bayes parameters per class 0..K-1 and feature 0..511 of the trait vectors.
WITH train AS (
  SELECT vector_id, CAST(label AS INTEGER) AS label, features FROM trait_vectors
  WHERE label IS NOT NULL AND label >= 0 AND label = floor(label)
    AND features IS NOT NULL AND features.size = 512
),
cls AS (SELECT label, count(*) AS n FROM train GROUP BY label),
kt AS (SELECT max(label) + 1 AS k, sum(n) AS total FROM cls),
classes AS (
  SELECT g.label, coalesce(c.n, 0) AS n,
         CASE WHEN coalesce(c.n, 0) = 0 THEN '-inf'::DOUBLE
              ELSE ln(c.n) - ln((SELECT total FROM kt) + (SELECT k FROM kt)) END AS log_prior
  FROM (SELECT unnest(range(0, (SELECT k FROM kt))) AS label) g LEFT JOIN cls c USING (label)
),
act AS (SELECT label, unnest(features.indices) AS feature, unnest(features."values") AS v FROM train),
m AS (SELECT label, feature, count(*) AS m FROM act WHERE v <> 0 GROUP BY 1, 2),
params AS (
  SELECT c.label, f.feature, c.log_prior,
         ln((coalesce(m.m, 0) + 1.0) / (c.n + 2)) AS log_p,
         ln(1 - (coalesce(m.m, 0) + 1.0) / (c.n + 2)) AS log_q
  FROM classes c CROSS JOIN (SELECT unnest(range(0, 512)) AS feature) f
  LEFT JOIN m ON m.label = c.label AND m.feature = f.feature
)
SELECT label, feature, log_prior, log_p, log_q FROM params
