WITH agg AS (
  SELECT service, count(*) AS n
  FROM timed GROUP BY service
)
SELECT s.service, coalesce(a.n, 0) AS total_rides
FROM services s LEFT JOIN agg a ON s.service = a.service
