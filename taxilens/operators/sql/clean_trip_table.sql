SELECT service, VendorID, pickup_ts, dropoff_ts, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       Airport_fee, ehail_fee, trip_type,
       count(*) AS copies
FROM trips
WHERE pickup_ts >= TIMESTAMP '2024-02-01' AND pickup_ts < TIMESTAMP '2024-03-01' AND dropoff_ts > pickup_ts
  AND trip_distance BETWEEN 0 AND 1000 AND NOT isnan(trip_distance)
GROUP BY ALL
