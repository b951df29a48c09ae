SELECT service, CAST(VendorID AS BIGINT) AS vendor_id, max(tip_amount) AS max_tip
FROM trips GROUP BY service, VendorID
