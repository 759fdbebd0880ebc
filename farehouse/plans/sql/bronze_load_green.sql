SELECT
    vendor_id AS VendorID, pickup_datetime AS lpep_pickup_datetime,
    dropoff_datetime AS lpep_dropoff_datetime, store_and_fwd_flag, rate_code AS RatecodeID,
    pickup_zone AS PULocationID, dropoff_zone AS DOLocationID, passenger_count, trip_distance,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    try_cast(trunc(ehail_fee) AS INT) AS ehail_fee, improvement_surcharge, total_amount,
    payment_type, trip_type, congestion_surcharge, pickup_date AS lpep_pickup_date,
    transient_table_name
FROM accepted
WHERE color = 'green'
