SELECT t.service, z.zone_id, z.zone_name, t.VendorID, t.pickup_ts, t.dropoff_ts
FROM trips t JOIN zone_rows z ON t.PULocationID = z.zone_id
