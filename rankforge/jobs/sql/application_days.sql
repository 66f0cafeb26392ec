-- Requests and distinct animals per valid application date.
WITH typed AS (
  SELECT request_id, panda_id, applied_on,
         CASE WHEN regexp_full_match(trim(applied_on, E' \t\n\r\f\v'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(trim(applied_on, E' \t\n\r\f\v'), '%m/%d/%Y')::DATE END AS applied_date
  FROM adoption_requests
)
SELECT applied_date, count(*) AS n_requests, count(DISTINCT panda_id) AS n_pandas
FROM typed WHERE applied_date IS NOT NULL GROUP BY 1
