SELECT vendor_id, passenger_count, total_amount, pickup_date, pickup_datetime, dropoff_datetime,
    color
FROM accepted
WHERE pickup_date BETWEEN DATE '2023-02-27' AND DATE '2023-03-12'
