SELECT service, CAST(coalesce(PULocationID, 0) AS INTEGER) AS zone_id, sum(coalesce(tip_amount, 0.0)) AS total_tips
FROM trips GROUP BY service, coalesce(PULocationID, 0)
