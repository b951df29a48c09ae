SELECT service, VendorID, pickup_ts, dropoff_ts, passenger_count, trip_distance, PULocationID, DOLocationID, payment_type, fare_amount, tip_amount, total_amount FROM trips WHERE trip_distance > 17
