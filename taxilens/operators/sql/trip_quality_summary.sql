WITH flags AS (
  SELECT service,
         duration_s < 0 AS dropoff_before_pickup,
         duration_s = 0 AS zero_duration,
         duration_s > 12 * 3600 AS duration_over_12_hours,
         NOT (pickup_ts >= TIMESTAMP '2024-02-01 00:00:00' AND pickup_ts < TIMESTAMP '2024-03-01 00:00:00')
           AS pickup_outside_month,
         trip_distance IS NULL OR isnan(trip_distance) AS missing_or_nan_distance,
         trip_distance = 0 AS zero_distance,
         trip_distance > 500 AND NOT isnan(trip_distance) AS implausible_distance,
         fare_amount < 0 AS negative_fare,
         fare_amount IS NULL AS missing_fare,
         passenger_count IS NULL AS missing_passenger_count,
         PULocationID IS NULL OR PULocationID IN (264, 265) AS unknown_pickup_zone,
         DOLocationID IS NULL OR DOLocationID IN (264, 265) AS unknown_dropoff_zone,
         abs(total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
             + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
             + coalesce(congestion_surcharge, 0) + coalesce(Airport_fee, 0) + coalesce(ehail_fee, 0))) > 0.01
           AS total_does_not_add_up
  FROM timed
),
per_service AS (
  SELECT s.service, count(f.service) AS rides,
         count(*) FILTER (WHERE f.dropoff_before_pickup) AS dropoff_before_pickup,
         count(*) FILTER (WHERE f.zero_duration) AS zero_duration,
         count(*) FILTER (WHERE f.duration_over_12_hours) AS duration_over_12_hours,
         count(*) FILTER (WHERE f.pickup_outside_month) AS pickup_outside_month,
         count(*) FILTER (WHERE f.missing_or_nan_distance) AS missing_or_nan_distance,
         count(*) FILTER (WHERE f.zero_distance) AS zero_distance,
         count(*) FILTER (WHERE f.implausible_distance) AS implausible_distance,
         count(*) FILTER (WHERE f.negative_fare) AS negative_fare,
         count(*) FILTER (WHERE f.missing_fare) AS missing_fare,
         count(*) FILTER (WHERE f.missing_passenger_count) AS missing_passenger_count,
         count(*) FILTER (WHERE f.unknown_pickup_zone) AS unknown_pickup_zone,
         count(*) FILTER (WHERE f.unknown_dropoff_zone) AS unknown_dropoff_zone,
         count(*) FILTER (WHERE f.total_does_not_add_up) AS total_does_not_add_up
  FROM services s LEFT JOIN flags f ON s.service = f.service
  GROUP BY s.service
),
long AS (
  UNPIVOT per_service ON COLUMNS(* EXCLUDE (service, rides)) INTO NAME issue VALUE trips
)
SELECT service, issue, CAST(trips AS BIGINT) AS trips,
       CASE WHEN rides = 0 THEN NULL ELSE trips / rides END AS share
FROM long
ORDER BY service, issue
