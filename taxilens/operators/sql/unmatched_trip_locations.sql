WITH sides AS (
  SELECT service, 'pickup' AS side, coalesce(PULocationID, 0) AS location_id FROM trips
  UNION ALL
  SELECT service, 'dropoff', coalesce(DOLocationID, 0) FROM trips
)
SELECT service, side, CAST(location_id AS INTEGER) AS location_id, count(*) AS trips
FROM sides
WHERE location_id NOT IN (SELECT zone_id FROM zone_rows)
GROUP BY service, side, location_id
