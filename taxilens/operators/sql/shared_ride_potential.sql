WITH once AS (
  SELECT DISTINCT * FROM trips
  WHERE PULocationID NOT IN (264, 265) AND DOLocationID NOT IN (264, 265)
),
gaps AS (
  SELECT service, PULocationID, DOLocationID, pickup_ts,
         coalesce(pickup_ts - lag(pickup_ts) OVER route > INTERVAL 5 MINUTE, true) AS begins
  FROM once WINDOW route AS (PARTITION BY service, PULocationID, DOLocationID ORDER BY pickup_ts)
),
runs AS (
  SELECT service, PULocationID, DOLocationID,
         sum(begins::INTEGER) OVER (PARTITION BY service, PULocationID, DOLocationID ORDER BY pickup_ts) AS run
  FROM gaps
),
sizes AS (
  SELECT service, PULocationID, DOLocationID, run, count(*) AS trips FROM runs GROUP BY ALL
)
SELECT service, PULocationID AS zone_id, CAST(sum(trips) AS BIGINT) AS trips,
       CAST(sum(trips // 2) AS BIGINT) AS shared_pairs, sum(trips // 2) / sum(trips) AS saved_share
FROM sizes GROUP BY service, PULocationID
