WITH numbered AS (
  SELECT *, row_number() OVER w AS copy, first_value(received_at) OVER w AS first_received_at
  FROM meter_receipts WHERE record_id IS NOT NULL
  WINDOW w AS (PARTITION BY service, record_id ORDER BY received_at, receipt_id)
)
SELECT receipt_id, service, record_id, first_received_at, received_at,
       (epoch_us(received_at) - epoch_us(first_received_at)) / 1000000.0 AS delay_seconds
FROM numbered WHERE copy > 1
