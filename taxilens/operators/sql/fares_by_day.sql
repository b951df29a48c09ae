SELECT service, CAST(dropoff_ts AS DATE) AS date, sum(fare_amount) AS total_fares
FROM trips WHERE dropoff_ts >= TIMESTAMP '2024-02-01 00:00:00' AND dropoff_ts < TIMESTAMP '2024-03-01 00:00:00'
GROUP BY service, CAST(dropoff_ts AS DATE)
ORDER BY date, service
