-- Share of surveyed weights of the same sex and age at or below each surveyed weight.
WITH animals AS (
  SELECT panda_id, born_on, upper(regexp_replace(sex, '^\s+|\s+$', '', 'g')) AS sex FROM pandas
),
surveys AS (
  SELECT s.score_id, a.sex, CAST(CAST(s.weight_kg AS VARCHAR) AS DOUBLE) AS kg,
         year(s.surveyed_at) - year(a.born_on)
           - CASE WHEN strftime(s.surveyed_at, '%m%d') < strftime(a.born_on, '%m%d') THEN 1 ELSE 0 END AS age_years
  FROM panda_scores s JOIN animals a USING (panda_id)
  WHERE a.sex IN ('F', 'M') AND CAST(s.surveyed_at AS DATE) >= a.born_on
    AND s.weight_kg IS NOT NULL AND NOT isnan(s.weight_kg)
)
SELECT score_id, sex, age_years, count(*) OVER (PARTITION BY sex, age_years) AS n_peers,
       100.0 * count(*) OVER (PARTITION BY sex, age_years ORDER BY kg)
         / count(*) OVER (PARTITION BY sex, age_years) AS percentile
FROM surveys
