SELECT service, record_id, count(*) AS copies,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       first(pickup_datetime ORDER BY received_at, receipt_id) AS pickup_datetime
FROM meter_receipts
WHERE record_id IS NOT NULL
GROUP BY service, record_id
