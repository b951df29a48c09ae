WITH per_zone AS (
  SELECT service, PULocationID AS zone_id, count(*) AS rides,
         sum(count(*)) OVER (PARTITION BY service) AS n
  FROM trips GROUP BY service, PULocationID
)
SELECT service, zone_id, rides AS approx_rides FROM per_zone
WHERE zone_id IS NOT NULL AND rides >= 0.02 * n
