SELECT service, PULocationID AS pickup_zone_id, DOLocationID AS dropoff_zone_id,
       count(*) AS trips, sum(fare_amount) AS total_fares
FROM trips GROUP BY service, PULocationID, DOLocationID
