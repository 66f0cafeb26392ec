-- The ten tokens found in the most notes of each agreed mood, ties by token.
WITH moods AS (
  SELECT note_id, min(mood) AS mood FROM note_labels WHERE mood IS NOT NULL
  GROUP BY note_id HAVING min(mood) = max(mood)
),
toks AS (
  SELECT DISTINCT n.note_id, m.mood, unnest(string_split_regex(lower(n.body), '[ \t\n\r\f\x0B]')) AS token
  FROM keeper_notes n JOIN moods m USING (note_id)
),
counts AS (SELECT mood, token, count(DISTINCT note_id) AS n_notes FROM toks WHERE token <> '' GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY mood ORDER BY n_notes DESC, token) AS rank FROM counts)
SELECT mood, CAST(rank AS INTEGER) AS rank, token, n_notes FROM ranked WHERE rank <= 10
