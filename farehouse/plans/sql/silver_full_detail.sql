SELECT
    color, transient_table_name, vendor_id, pickup_date, pickup_datetime, dropoff_datetime,
    pickup_zone, dropoff_zone, passenger_count, trip_distance, rate_code, store_and_fwd_flag,
    payment_type, trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, congestion_surcharge, airport_fee,
    try_cast(trunc(ehail_fee) AS INT) AS ehail_fee, total_amount
FROM accepted
