SELECT service, payment_type, count(*) AS rides, sum(tip_amount) AS total_tips,
       sum(fare_amount) AS total_fares,
       CASE WHEN sum(fare_amount) = 0 THEN NULL ELSE sum(tip_amount) / sum(fare_amount) END AS tip_share
FROM trips GROUP BY service, payment_type
