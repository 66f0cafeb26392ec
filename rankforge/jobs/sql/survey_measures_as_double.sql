-- score_id and every survey measure converted to double.
SELECT score_id, calmness, playfulness, coat_softness, appetite,
       CAST(CAST(weight_kg AS VARCHAR) AS DOUBLE) AS weight_kg, CAST(bamboo_g AS DOUBLE) AS bamboo_g,
       CAST(keeper_rating AS DOUBLE) AS keeper_rating,
       CAST(regexp_replace(girth_cm, '^\s+|\s+$', '', 'g') AS DOUBLE) AS girth_cm
FROM panda_scores
