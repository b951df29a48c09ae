WITH per_date AS (
  SELECT service, CAST(pickup_ts AS DATE) AS date, count(*) AS total_rides
  FROM trips GROUP BY service, CAST(pickup_ts AS DATE)
)
SELECT p.service, w.precipitation_mm > 0 AS wet, count(*) AS days, avg(p.total_rides) AS avg_rides
FROM per_date p JOIN weather_days w ON p.date = w.date
GROUP BY p.service, w.precipitation_mm > 0
