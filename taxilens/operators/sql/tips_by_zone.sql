WITH totals AS (
  SELECT service, coalesce(PULocationID, 0) AS zone_id, sum(coalesce(tip_amount, 0.0)) AS total_tips
  FROM trips GROUP BY service, coalesce(PULocationID, 0)
)
SELECT t.service, CAST(t.zone_id AS INTEGER) AS zone_id, z.zone_name, t.total_tips
FROM totals t LEFT JOIN zone_rows z ON t.zone_id = z.zone_id
ORDER BY t.zone_id, t.service
