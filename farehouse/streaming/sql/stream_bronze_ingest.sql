SELECT vendor_id, passenger_count, total_amount, pickup_date, pickup_datetime, dropoff_datetime,
    color, transient_table_name
FROM accepted
