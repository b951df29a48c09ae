WITH agg AS (
  SELECT service, CAST(sum(passenger_count) AS BIGINT) AS p
  FROM timed GROUP BY service
)
SELECT s.service, coalesce(a.p, 0) AS total_passengers
FROM services s LEFT JOIN agg a ON s.service = a.service
