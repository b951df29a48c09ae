WITH agg AS (
  SELECT service, count(*) FILTER (WHERE trip_distance > 1) AS n
  FROM timed GROUP BY service
)
SELECT s.service, coalesce(a.n, 0) AS rides_count
FROM services s LEFT JOIN agg a ON s.service = a.service
