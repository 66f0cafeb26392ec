-- Every request with its month/day/year date typed, or null and not valid.
WITH typed AS (
  SELECT request_id, panda_id, applied_on,
         CASE WHEN regexp_full_match(trim(applied_on, E' \t\n\r\f\v'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(trim(applied_on, E' \t\n\r\f\v'), '%m/%d/%Y')::DATE END AS applied_date
  FROM adoption_requests
)
SELECT request_id, applied_on, applied_date, applied_date IS NOT NULL AS valid FROM typed
