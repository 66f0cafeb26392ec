-- Occurrences and containing notes of every non-empty lower-cased token of the keeper notes.
WITH toks AS (
  SELECT note_id, unnest(string_split_regex(lower(body), '[ \t\n\r\f\x0B]')) AS token FROM keeper_notes
)
SELECT token, count(*) AS n_occurrences, count(DISTINCT note_id) AS n_notes
FROM toks WHERE token <> '' GROUP BY token
