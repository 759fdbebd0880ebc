SELECT transient_table_name, column_name, value, count(*) AS trips
FROM (
    SELECT file, 'vendor_id', vendor_id::VARCHAR FROM accepted WHERE vendor_id NOT IN (1, 2, 6)
    UNION ALL
    SELECT file, 'rate_code', rate_code FROM accepted WHERE rate_code NOT IN (1, 2, 3, 4, 5, 99)
    UNION ALL
    SELECT file, 'payment_type', payment_type
    FROM accepted WHERE payment_type NOT IN (0, 1, 2, 3, 4)
    UNION ALL
    SELECT file, 'trip_type', trip_type FROM accepted WHERE trip_type NOT IN (1, 2)
    UNION ALL
    SELECT file, 'store_and_fwd_flag', store_and_fwd_flag
    FROM accepted WHERE store_and_fwd_flag NOT IN ('Y', 'N')
    UNION ALL
    SELECT file, 'pickup_zone', pickup_zone FROM accepted WHERE pickup_zone NOT BETWEEN 1 AND 265
    UNION ALL
    SELECT file, 'dropoff_zone', dropoff_zone FROM accepted WHERE dropoff_zone NOT BETWEEN 1 AND 265
) AS found (transient_table_name, column_name, value)
GROUP BY ALL
