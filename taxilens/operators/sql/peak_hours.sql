SELECT service, CAST(hour(dropoff_ts) AS INTEGER) AS hour, count(*) AS total_rides
FROM trips GROUP BY service, hour(dropoff_ts)
ORDER BY total_rides DESC, hour, service
