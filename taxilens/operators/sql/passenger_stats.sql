WITH agg AS (
  SELECT service, avg(passenger_count) AS m, stddev_samp(passenger_count) AS sd
  FROM timed GROUP BY service
)
SELECT s.service, a.m AS avg_passenger_count, a.sd AS stddev_passenger_count, a.m + 2 * a.sd AS threshold
FROM services s LEFT JOIN agg a ON s.service = a.service
