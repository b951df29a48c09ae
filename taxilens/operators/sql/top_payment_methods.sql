SELECT service, payment_type, count(payment_type) AS count
FROM trips GROUP BY service, payment_type
ORDER BY count DESC, payment_type NULLS LAST, service
