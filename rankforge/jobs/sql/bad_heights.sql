-- Survey rows whose height text, trimmed, is not a decimal or exponent number.
SELECT score_id, height_cm FROM panda_scores
WHERE height_cm IS NOT NULL
  AND NOT regexp_full_match(regexp_replace(height_cm, '^\s+|\s+$', '', 'g'),
                            '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
