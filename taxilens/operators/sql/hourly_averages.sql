SELECT service, CAST(hour(dropoff_ts) AS INTEGER) AS hour,
       avg(trip_distance) AS avg_trip_distance, avg(duration_s) AS avg_duration_in_seconds
FROM timed GROUP BY service, hour(dropoff_ts)
ORDER BY hour, service
