-- The ten animals with the most adoption requests, ties by panda_id.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, panda_id) AS INTEGER) AS rank, panda_id, count(*) AS n_requests
FROM adoption_requests GROUP BY panda_id
ORDER BY n_requests DESC, panda_id LIMIT 10
