WITH agg AS (
  SELECT service, first(pickup_ts ORDER BY (epoch_us(pickup_ts) - epoch_us(date_trunc('day', pickup_ts))), pickup_ts) AS earliest_pickup,
         first(dropoff_ts ORDER BY (epoch_us(dropoff_ts) - epoch_us(date_trunc('day', dropoff_ts))) DESC, dropoff_ts DESC) AS latest_dropoff
  FROM timed GROUP BY service
)
SELECT s.service, a.earliest_pickup, a.latest_dropoff
FROM services s LEFT JOIN agg a ON s.service = a.service
