SELECT zone_id, count(*) AS copies, count(DISTINCT zone_name) AS distinct_names
FROM zone_rows GROUP BY zone_id HAVING count(*) > 1
