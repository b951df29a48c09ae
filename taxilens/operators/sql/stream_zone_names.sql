SELECT t.service, t.VendorID, t.pickup_ts, t.dropoff_ts, t.PULocationID, t.DOLocationID, t.fare_amount,
       CASE WHEN pu.zone_id IS NULL THEN '' ELSE pu.zone_name END AS PULocationName,
       CASE WHEN dz.zone_id IS NULL THEN '' ELSE dz.zone_name END AS DOLocationName
FROM trips t
LEFT JOIN zone_rows pu ON coalesce(t.PULocationID, 0) = pu.zone_id
LEFT JOIN zone_rows dz ON coalesce(t.DOLocationID, 0) = dz.zone_id
