WITH rides AS (
  SELECT service, CAST(first(pickup_datetime ORDER BY received_at, receipt_id) AS DATE) AS pickup_date,
         CAST(min(received_at) AS DATE) AS load_date
  FROM meter_receipts
  WHERE record_id IS NOT NULL AND pickup_datetime IS NOT NULL
  GROUP BY service, record_id
)
SELECT service, pickup_date, load_date, count(*) AS new_rides,
       CAST(sum(count(*)) OVER (PARTITION BY service, pickup_date ORDER BY load_date) AS BIGINT) AS rides_so_far
FROM rides
GROUP BY service, pickup_date, load_date
