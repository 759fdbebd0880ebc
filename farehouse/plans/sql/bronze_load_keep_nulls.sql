SELECT color, transient_table_name, vendor_id, pickup_datetime, dropoff_datetime,
    passenger_count, total_amount, has_null
FROM delivered
WHERE NOT has_negative
