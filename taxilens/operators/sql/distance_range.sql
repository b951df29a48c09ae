WITH agg AS (
  SELECT service, min(coalesce(trip_distance, 0.0)) AS lo, max(coalesce(trip_distance, 0.0)) AS hi
  FROM timed GROUP BY service
)
SELECT s.service, a.lo AS shortest_ride, a.hi AS longest_ride
FROM services s LEFT JOIN agg a ON s.service = a.service
