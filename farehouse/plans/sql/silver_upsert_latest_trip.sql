SELECT color, vendor_id, pickup_datetime, dropoff_datetime, pickup_zone, dropoff_zone,
    passenger_count, total_amount, transient_table_name
FROM accepted
QUALIFY row_number() OVER (
    PARTITION BY color, vendor_id, pickup_datetime, dropoff_datetime, pickup_zone, dropoff_zone
    ORDER BY transient_table_name DESC, total_amount DESC, passenger_count DESC
) = 1
