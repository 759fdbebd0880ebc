SELECT vendor_id, passenger_count, total_amount, pickup_date, pickup_datetime, dropoff_datetime,
    color
FROM accepted_after_correction
