SELECT CAST(LocationID AS BIGINT) AS LocationID, Borough, zone, service_zone FROM taxi_zones
