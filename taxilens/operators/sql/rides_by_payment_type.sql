SELECT service, payment_type, count(*) AS rides_count FROM trips GROUP BY service, payment_type
