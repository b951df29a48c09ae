SELECT service, date_trunc('hour', received_at) AS arrival_hour, count(*) AS records,
       count(*) FILTER (received_at - pickup_datetime >= INTERVAL 1 HOUR AND received_at - pickup_datetime < INTERVAL 24 HOURS) AS hours_late,
       count(*) FILTER (received_at - pickup_datetime >= INTERVAL 24 HOURS) AS days_late
FROM meter_receipts
GROUP BY service, date_trunc('hour', received_at)
