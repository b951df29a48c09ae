SELECT service, count(*) AS rides, CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers,
       sum(fare_amount) AS total_fares
FROM trips GROUP BY service
