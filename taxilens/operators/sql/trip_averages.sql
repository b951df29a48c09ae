WITH agg AS (
  SELECT service, avg(trip_distance) AS d, avg(duration_s) AS s
  FROM timed GROUP BY service
)
SELECT s.service, a.d AS avg_trip_distance, a.s AS avg_duration_in_seconds
FROM services s LEFT JOIN agg a ON s.service = a.service
