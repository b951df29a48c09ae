SELECT service, dayname(dropoff_ts) AS day_of_week,
       CAST(dayofweek(dropoff_ts) + 1 AS INTEGER) AS day_of_week_num,
       avg(trip_distance) AS avg_trip_distance, avg(duration_s) AS avg_duration_in_seconds
FROM timed GROUP BY service, dayname(dropoff_ts), dayofweek(dropoff_ts)
ORDER BY day_of_week_num, service
