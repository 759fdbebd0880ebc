SELECT DISTINCT color, vendor_id, pickup_datetime, dropoff_datetime, pickup_zone, dropoff_zone,
    passenger_count, total_amount
FROM accepted
