trips AS (
  SELECT 'yellow' AS service, CAST(VendorID AS INTEGER) AS VendorID,
         tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
         CAST(passenger_count AS BIGINT) AS passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance,
         CAST(RatecodeID AS BIGINT) AS RatecodeID, store_and_fwd_flag,
         CAST(PULocationID AS INTEGER) AS PULocationID, CAST(DOLocationID AS INTEGER) AS DOLocationID,
         CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
         tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee,
         CAST(NULL AS DOUBLE) AS ehail_fee, CAST(NULL AS BIGINT) AS trip_type
  FROM yellow_trips
  UNION ALL
  SELECT 'green', CAST(VendorID AS INTEGER), lpep_pickup_datetime, lpep_dropoff_datetime,
         CAST(passenger_count AS BIGINT), CAST(trip_distance AS DOUBLE), CAST(RatecodeID AS BIGINT),
         store_and_fwd_flag, CAST(PULocationID AS INTEGER), CAST(DOLocationID AS INTEGER),
         CAST(payment_type AS BIGINT), fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, congestion_surcharge, CAST(NULL AS DOUBLE),
         ehail_fee, CAST(trip_type AS BIGINT)
  FROM green_trips
),
timed AS (
  SELECT *,
         (epoch_us(date_trunc('second', dropoff_ts)) - epoch_us(date_trunc('second', pickup_ts))) // 1000000
           AS duration_s
  FROM trips
),
zone_rows AS (
  SELECT CAST(coalesce(LocationID, 0) AS INTEGER) AS zone_id, zone AS zone_name FROM taxi_zones
),
weather_parsed AS (
  SELECT CASE WHEN regexp_full_match(time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(time, '%m/%d/%Y') AS DATE) END AS date,
         time, precipitation_sum, temperature_2m_mean
  FROM weather_daily
),
weather_days AS (
  SELECT date,
         CASE WHEN precipitation_sum IS NULL OR isnan(precipitation_sum) THEN 0.0 ELSE precipitation_sum END
           AS precipitation_mm,
         CASE WHEN temperature_2m_mean IS NULL OR isnan(temperature_2m_mean) THEN 0.0 ELSE temperature_2m_mean END
           AS temperature_c
  FROM weather_parsed WHERE date IS NOT NULL
),
services AS (
  SELECT * FROM (VALUES ('yellow'), ('green')) AS s(service)
)
