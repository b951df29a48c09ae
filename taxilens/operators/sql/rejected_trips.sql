SELECT service, VendorID, pickup_ts, dropoff_ts, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       Airport_fee, ehail_fee, trip_type,
       count(*) AS copies,
       list_filter([
         CASE WHEN pickup_ts < TIMESTAMP '2024-02-01' OR pickup_ts >= TIMESTAMP '2024-03-01' THEN 'pickup outside the month' END,
         CASE WHEN dropoff_ts <= pickup_ts THEN 'dropoff not after pickup' END,
         CASE WHEN trip_distance IS NULL OR isnan(trip_distance) THEN 'distance missing' END,
         CASE WHEN trip_distance < 0 THEN 'distance negative' END,
         CASE WHEN trip_distance > 1000 AND NOT isnan(trip_distance) THEN 'distance over 1,000 miles' END
       ], lambda reason: reason IS NOT NULL) AS reasons
FROM trips
GROUP BY ALL HAVING len(reasons) > 0
