-- Size, bad labels, class count and widths of the labelled trait vectors.
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE NOT (label >= 0 AND label = floor(label))) AS n_bad_label,
       CAST(max(label) FILTER (WHERE label >= 0 AND label = floor(label)) + 1 AS INTEGER) AS n_classes,
       CAST(min(features.size) AS INTEGER) AS min_width, CAST(max(features.size) AS INTEGER) AS max_width
FROM trait_vectors WHERE label IS NOT NULL AND features IS NOT NULL
