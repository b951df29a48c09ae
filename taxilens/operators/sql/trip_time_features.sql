SELECT service, VendorID, pickup_ts, dropoff_ts, trip_distance,
       duration_s AS duration_in_seconds,
       CAST(hour(dropoff_ts) AS INTEGER) AS hour,
       dayname(dropoff_ts) AS day_of_week,
       CAST(dayofweek(dropoff_ts) + 1 AS INTEGER) AS day_of_week_num
FROM timed
