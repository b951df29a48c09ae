WITH unusual AS (
SELECT t.service, t.VendorID, t.pickup_ts, t.dropoff_ts, t.passenger_count, t.trip_distance, t.PULocationID, t.DOLocationID, t.payment_type, t.fare_amount, t.tip_amount, t.total_amount
FROM trips t
JOIN (SELECT service, avg(passenger_count) + 2 * stddev_samp(passenger_count) AS threshold
      FROM trips GROUP BY service) s ON t.service = s.service
WHERE t.passenger_count > s.threshold
)
SELECT t.service, t.VendorID, t.pickup_ts, t.dropoff_ts, t.passenger_count, t.trip_distance, t.PULocationID, t.DOLocationID, t.payment_type, t.fare_amount, t.tip_amount, t.total_amount,
       CASE WHEN pu.zone_id IS NULL THEN '' ELSE pu.zone_name END AS PULocationName,
       CASE WHEN dz.zone_id IS NULL THEN '' ELSE dz.zone_name END AS DOLocationName
FROM unusual t
LEFT JOIN zone_rows pu ON coalesce(t.PULocationID, 0) = pu.zone_id
LEFT JOIN zone_rows dz ON coalesce(t.DOLocationID, 0) = dz.zone_id
