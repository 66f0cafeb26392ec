-- The first and second earliest valid application date of every animal.
WITH typed AS (
  SELECT request_id, panda_id, applied_on,
         CASE WHEN regexp_full_match(trim(applied_on, E' \t\n\r\f\v'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(trim(applied_on, E' \t\n\r\f\v'), '%m/%d/%Y')::DATE END AS applied_date
  FROM adoption_requests
),
ranked AS (
  SELECT panda_id, applied_date, row_number() OVER (PARTITION BY panda_id ORDER BY applied_date) AS rank
  FROM typed WHERE applied_date IS NOT NULL
)
SELECT panda_id, CAST(rank AS BIGINT) AS rank, applied_date FROM ranked WHERE rank <= 2
