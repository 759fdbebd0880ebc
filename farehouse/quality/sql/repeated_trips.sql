SELECT color, vendor_id, pickup_datetime, dropoff_datetime, total_amount, count(*) AS copies,
    count(DISTINCT file) AS batches, min(file) AS first_batch, max(file) AS last_batch
FROM accepted
GROUP BY color, vendor_id, pickup_datetime, dropoff_datetime, pickup_zone, dropoff_zone,
    passenger_count, trip_distance, rate_code, store_and_fwd_flag, payment_type, trip_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    congestion_surcharge, airport_fee, try_cast(trunc(ehail_fee) AS INT), total_amount
HAVING copies > 1
