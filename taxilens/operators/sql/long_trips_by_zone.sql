SELECT service, CAST(coalesce(PULocationID, 0) AS INTEGER) AS zone_id, count(*) AS trips,
       count(*) FILTER (WHERE trip_distance > 17) AS long_trips,
       (count(*) FILTER (WHERE trip_distance > 17)) / count(*) AS long_share
FROM trips GROUP BY service, coalesce(PULocationID, 0)
