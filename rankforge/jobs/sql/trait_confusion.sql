-- True against predicted class over the training vectors.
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
),
scored AS (SELECT vector_id, features FROM trait_vectors WHERE features IS NOT NULL AND features.size = 512),
sact AS (
  SELECT DISTINCT vector_id, feature FROM (
    SELECT vector_id, unnest(features.indices) AS feature, unnest(features."values") AS v FROM scored)
  WHERE v <> 0
),
base AS (SELECT label, any_value(log_prior) + sum(log_q) AS const FROM params GROUP BY label),
delta AS (
  SELECT a.vector_id, p.label, sum(p.log_p - p.log_q) AS d
  FROM sact a JOIN params p USING (feature) GROUP BY 1, 2
),
raw AS (
  SELECT s.vector_id, b.label, b.const + coalesce(d.d, 0) AS score
  FROM scored s CROSS JOIN base b LEFT JOIN delta d ON d.vector_id = s.vector_id AND d.label = b.label
),
best AS (SELECT vector_id, max(score) AS top FROM raw GROUP BY vector_id),
pred AS (
  SELECT r.vector_id, min(r.label) FILTER (WHERE r.score = b.top) AS prediction
  FROM raw r JOIN best b USING (vector_id) GROUP BY r.vector_id
)
SELECT t.label, CAST(p.prediction AS INTEGER) AS prediction, count(*) AS n
FROM train t JOIN pred p USING (vector_id) GROUP BY 1, 2
