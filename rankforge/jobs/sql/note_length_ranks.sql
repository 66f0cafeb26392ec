-- The 1st, 2nd, 10th and 100th longest note per language by non-empty token count.
WITH lengths AS (
  SELECT note_id, lang,
         coalesce(len(list_filter(string_split_regex(lower(body), '[ \t\n\r\f\x0B]'), lambda t: t <> '')), 0) AS n_tokens
  FROM keeper_notes WHERE lang IS NOT NULL
),
ranked AS (SELECT lang, n_tokens, row_number() OVER (PARTITION BY lang ORDER BY n_tokens DESC) AS rank FROM lengths)
SELECT lang, CAST(rank AS BIGINT) AS rank, CAST(n_tokens AS BIGINT) AS n_tokens FROM ranked WHERE rank IN (1, 2, 10, 100)
