WITH once AS (
  SELECT service, coalesce(PULocationID, 0) AS pu, coalesce(DOLocationID, 0) AS d,
         date_trunc('hour', pickup_ts) AS h, CAST(date_trunc('day', pickup_ts) AS TIMESTAMP) AS day,
         CAST(date_trunc('month', pickup_ts) AS TIMESTAMP) AS m
  FROM (SELECT DISTINCT * FROM trips)
),
level1 AS (
  SELECT service, pu, d, h, count(*) AS trips FROM once GROUP BY ALL HAVING count(*) >= 10
),
after1 AS (SELECT * FROM once ANTI JOIN level1 USING (service, pu, d, h)),
level2 AS (
  SELECT service, pu, d, day, count(*) AS trips FROM after1 GROUP BY ALL HAVING count(*) >= 10
),
after2 AS (SELECT * FROM after1 ANTI JOIN level2 USING (service, pu, d, day)),
level3 AS (
  SELECT service, pu, d, m, count(*) AS trips FROM after2 GROUP BY ALL HAVING count(*) >= 10
),
after3 AS (SELECT * FROM after2 ANTI JOIN level3 USING (service, pu, d, m))
SELECT service, 1 AS level, pu AS pickup_zone, d AS dropoff_zone, h AS period_start, trips FROM level1
UNION ALL SELECT service, 2, pu, d, day, trips FROM level2
UNION ALL SELECT service, 3, pu, d, m, trips FROM level3
UNION ALL
SELECT service, 4, pu, NULL, m, count(*) FROM after3 GROUP BY service, pu, m HAVING count(*) >= 10
