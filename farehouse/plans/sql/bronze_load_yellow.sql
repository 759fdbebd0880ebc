SELECT
    vendor_id AS VendorID, pickup_datetime AS tpep_pickup_datetime,
    dropoff_datetime AS tpep_dropoff_datetime, passenger_count, trip_distance,
    rate_code AS RatecodeID, store_and_fwd_flag, pickup_zone AS PULocationID,
    dropoff_zone AS DOLocationID, payment_type::BIGINT AS payment_type, fare_amount, extra, mta_tax,
    tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
    airport_fee, pickup_date AS tpep_pickup_date, transient_table_name
FROM accepted
WHERE color = 'yellow'
