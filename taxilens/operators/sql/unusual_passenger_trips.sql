SELECT t.service, t.VendorID, t.pickup_ts, t.dropoff_ts, t.passenger_count, t.trip_distance, t.PULocationID, t.DOLocationID, t.payment_type, t.fare_amount, t.tip_amount, t.total_amount
FROM trips t
JOIN (SELECT service, avg(passenger_count) + 2 * stddev_samp(passenger_count) AS threshold
      FROM trips GROUP BY service) s ON t.service = s.service
WHERE t.passenger_count > s.threshold
ORDER BY t.passenger_count DESC, t.service
