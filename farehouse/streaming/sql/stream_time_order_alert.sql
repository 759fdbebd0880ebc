SELECT color, transient_table_name, vendor_id, pickup_datetime, dropoff_datetime,
    -seconds AS reversed_seconds
FROM accepted
WHERE seconds < 0
