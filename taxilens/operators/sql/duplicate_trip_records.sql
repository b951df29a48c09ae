WITH copies AS (
  SELECT service, count(*) AS n
  FROM trips
  GROUP BY service, VendorID, pickup_ts, dropoff_ts, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, ehail_fee, trip_type
),
per AS (
  SELECT service, count(*) AS repeated_records, CAST(sum(n - 1) AS BIGINT) AS extra_copies
  FROM copies WHERE n > 1 GROUP BY service
),
totals AS (
  SELECT s.service, count(t.service) AS trips FROM services s LEFT JOIN trips t ON s.service = t.service
  GROUP BY s.service
)
SELECT t.service, t.trips, coalesce(p.repeated_records, 0) AS repeated_records,
       coalesce(p.extra_copies, 0) AS extra_copies
FROM totals t LEFT JOIN per p ON t.service = p.service
ORDER BY t.service
