SELECT (SELECT avg(total_amount) FROM yellow_trips) AS yellow_price,
       (SELECT avg(total_amount) FROM green_trips) AS green_price
