WITH picked AS (
  SELECT service, PULocationID AS zone_id, date_trunc('hour', pickup_ts) AS hour_start
  FROM trips
  WHERE PULocationID IS NOT NULL AND pickup_ts >= TIMESTAMP '2024-02-01' AND pickup_ts < TIMESTAMP '2024-03-01'
),
grid AS (
  SELECT z.service, z.zone_id, h.hour_start
  FROM (SELECT DISTINCT service, zone_id FROM picked) z
  CROSS JOIN (SELECT unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-02-29 23:00:00', INTERVAL 1 HOUR)) AS hour_start) h
),
counted AS (
  SELECT g.service, g.zone_id, g.hour_start, count(p.hour_start) AS rides
  FROM grid g LEFT JOIN picked p ON p.service = g.service AND p.zone_id = g.zone_id AND p.hour_start = g.hour_start
  GROUP BY ALL
),
compared AS (
  SELECT *, (sum(rides) OVER same - rides) / (count(*) OVER same - 1) AS usual_rides
  FROM counted
  WINDOW same AS (PARTITION BY service, zone_id, dayofweek(hour_start), hour(hour_start))
)
SELECT service, CAST(zone_id AS INTEGER) AS zone_id, CAST(hour_start AS TIMESTAMP) AS hour_start, rides, CAST(usual_rides AS DOUBLE) AS usual_rides
FROM compared WHERE rides > usual_rides + 3 * sqrt(greatest(usual_rides, 1))
