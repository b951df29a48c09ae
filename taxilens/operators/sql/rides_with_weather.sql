WITH per_date AS (
  SELECT service, CAST(pickup_ts AS DATE) AS date, count(*) AS total_rides
  FROM trips GROUP BY service, CAST(pickup_ts AS DATE)
)
SELECT p.service, p.date, p.total_rides, w.precipitation_mm, w.temperature_c
FROM per_date p JOIN weather_days w ON p.date = w.date
ORDER BY p.total_rides, p.date, p.service
