-- One row per labelled note: label count, whether labellers disagree, and the agreed mood.
SELECT note_id, CASE WHEN min(mood) = max(mood) THEN min(mood) END AS mood, count(*) AS n_labels,
       min(mood) <> max(mood) AS conflict
FROM note_labels WHERE mood IS NOT NULL GROUP BY note_id
