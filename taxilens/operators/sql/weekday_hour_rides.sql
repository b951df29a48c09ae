SELECT service, CAST(dayofweek(dropoff_ts) + 1 AS INTEGER) AS day_of_week_num,
       CAST(hour(dropoff_ts) AS INTEGER) AS hour, count(*) AS rides, avg(duration_s) AS avg_duration_in_seconds
FROM timed GROUP BY service, dayofweek(dropoff_ts), hour(dropoff_ts)
