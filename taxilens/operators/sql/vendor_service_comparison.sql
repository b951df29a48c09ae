SELECT service, CAST(VendorID AS BIGINT) AS vendor_id, count(*) AS rides,
       avg(total_amount) AS avg_total_amount, avg(trip_distance) AS avg_trip_distance,
       avg(duration_s) AS avg_duration_in_seconds
FROM timed GROUP BY service, VendorID
