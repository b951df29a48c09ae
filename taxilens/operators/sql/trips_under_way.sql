WITH once AS (
  SELECT DISTINCT * FROM trips WHERE dropoff_ts > pickup_ts
),
hours AS (
  SELECT service, unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-02-29 23:00:00', INTERVAL 1 HOUR)) AS hour_start
  FROM services
),
inside AS (
  SELECT h.service, h.hour_start, greatest(o.pickup_ts, h.hour_start) AS a,
         least(o.dropoff_ts, h.hour_start + INTERVAL 1 HOUR) AS b
  FROM hours h JOIN once o
    ON o.service = h.service AND o.pickup_ts < h.hour_start + INTERVAL 1 HOUR AND o.dropoff_ts > h.hour_start
),
levels AS (
  SELECT service, hour_start, moment, sum(sum(change)) OVER (PARTITION BY service, hour_start ORDER BY moment) AS level
  FROM (
    SELECT service, hour_start, a AS moment, 1 AS change FROM inside
    UNION ALL SELECT service, hour_start, b, -1 FROM inside WHERE b < hour_start + INTERVAL 1 HOUR
    UNION ALL SELECT service, hour_start, hour_start, 0 FROM hours
  ) GROUP BY service, hour_start, moment
),
peaks AS (
  SELECT service, hour_start, moment AS peak_at, level
  FROM levels QUALIFY row_number() OVER (PARTITION BY service, hour_start ORDER BY level DESC, moment) = 1
),
means AS (
  SELECT service, hour_start, sum(epoch_us(b) - epoch_us(a)) / 3600000000.0 AS mean_trips FROM inside GROUP BY ALL
)
SELECT p.service, p.hour_start, CAST(p.level AS BIGINT) AS peak_trips, p.peak_at, coalesce(m.mean_trips, 0.0) AS mean_trips
FROM peaks p LEFT JOIN means m USING (service, hour_start)
