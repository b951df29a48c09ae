SELECT service, CAST(hour(pickup_ts) AS INTEGER) AS hour, count(*) AS rides_count
FROM trips GROUP BY service, hour(pickup_ts)
ORDER BY hour, service
