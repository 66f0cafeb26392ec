-- Ascending position of every non-null coat_softness value.
SELECT score_id, coat_softness AS value,
       row_number() OVER (ORDER BY coat_softness, score_id) AS position
FROM panda_scores WHERE coat_softness IS NOT NULL
