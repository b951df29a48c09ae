SELECT service, CAST(pickup_ts AS DATE) AS date, count(*) AS rides,
       CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers,
       sum(fare_amount) AS total_fares, sum(tip_amount) AS total_tips, sum(total_amount) AS total_amount
FROM trips GROUP BY service, CAST(pickup_ts AS DATE)
