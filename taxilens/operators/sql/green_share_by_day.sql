SELECT CAST(pickup_ts AS DATE) AS date,
       count(*) FILTER (WHERE service = 'yellow') AS yellow_rides,
       count(*) FILTER (WHERE service = 'green') AS green_rides,
       (count(*) FILTER (WHERE service = 'green')) / count(*) AS green_share
FROM trips GROUP BY CAST(pickup_ts AS DATE)
