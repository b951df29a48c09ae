WITH a AS (
  SELECT service, CAST(hour(pickup_ts) AS INTEGER) AS hour, CAST(sum(duration_s) AS BIGINT) AS secs,
         sum(coalesce(trip_distance, 0.0)) AS miles
  FROM timed GROUP BY service, hour(pickup_ts)
)
SELECT service, hour, secs AS total_seconds, miles AS total_miles,
       CASE WHEN secs = 0 THEN NULL ELSE miles / secs * 3600 END AS avg_speed_mph
FROM a
