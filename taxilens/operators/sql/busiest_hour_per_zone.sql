WITH per_hour AS (
  SELECT service, PULocationID AS zone_id, CAST(hour(pickup_ts) AS INTEGER) AS hour, count(*) AS rides
  FROM trips WHERE PULocationID IS NOT NULL
  GROUP BY service, PULocationID, hour(pickup_ts)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY service, zone_id ORDER BY rides DESC, hour) AS rk FROM per_hour
)
SELECT service, zone_id, hour, rides FROM ranked WHERE rk = 1
