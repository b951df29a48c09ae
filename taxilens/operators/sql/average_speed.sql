WITH agg AS (
  SELECT service, CAST(sum(duration_s) AS BIGINT) AS secs, sum(coalesce(trip_distance, 0.0)) AS miles
  FROM timed GROUP BY service
)
SELECT s.service, a.secs AS total_seconds, a.miles AS total_miles, CASE WHEN a.secs = 0 THEN NULL ELSE a.miles / a.secs * 3600 END AS avg_speed_mph
FROM services s LEFT JOIN agg a ON s.service = a.service
