WITH agg AS (
  SELECT service, count(*) AS n,
         first(pickup_ts ORDER BY (epoch_us(pickup_ts) - epoch_us(date_trunc('day', pickup_ts))), pickup_ts) AS earliest_pickup,
         first(dropoff_ts ORDER BY (epoch_us(dropoff_ts) - epoch_us(date_trunc('day', dropoff_ts))) DESC, dropoff_ts DESC) AS latest_dropoff,
         CAST(sum(passenger_count) AS BIGINT) AS p,
         count(*) FILTER (WHERE trip_distance > 1) AS over1,
         min(coalesce(trip_distance, 0.0)) AS lo, max(coalesce(trip_distance, 0.0)) AS hi,
         CAST(sum(duration_s) AS BIGINT) AS secs, sum(coalesce(trip_distance, 0.0)) AS miles
  FROM timed GROUP BY service
)
SELECT s.service, coalesce(a.n, 0) AS total_rides, a.earliest_pickup, a.latest_dropoff,
       coalesce(a.p, 0) AS total_passengers, coalesce(a.over1, 0) AS rides_over_distance,
       a.lo AS shortest_ride, a.hi AS longest_ride, CASE WHEN a.secs = 0 THEN NULL ELSE a.miles / a.secs * 3600 END AS avg_speed_mph
FROM services s LEFT JOIN agg a ON s.service = a.service
