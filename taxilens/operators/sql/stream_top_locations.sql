WITH sides AS (
  SELECT service, PULocationID AS loc_id, 1 AS p, 0 AS d FROM trips WHERE PULocationID IS NOT NULL
  UNION ALL
  SELECT service, DOLocationID, 0, 1 FROM trips WHERE DOLocationID IS NOT NULL
),
counts AS (
  SELECT service, loc_id, CAST(sum(p) AS BIGINT) AS pickup_count, CAST(sum(d) AS BIGINT) AS dropoff_count
  FROM sides GROUP BY service, loc_id
),
ranked AS (
  SELECT *, pickup_count + dropoff_count AS total_count,
         row_number() OVER (PARTITION BY service ORDER BY pickup_count + dropoff_count DESC, loc_id) AS rk
  FROM counts WHERE pickup_count > 0 AND dropoff_count > 0
)
SELECT service, loc_id, pickup_count, dropoff_count, total_count FROM ranked WHERE rk <= 10
ORDER BY total_count DESC, loc_id, service
