SELECT
    license_num, dispatching_base_num, pickup_datetime, dropoff_datetime, PULocationID,
    DOLocationID, trip_miles, trip_time::BIGINT AS trip_time, base_passenger_fare, tolls, tips,
    driver_pay, pickup_datetime::DATE AS pickup_date,
    'fhvhv_tripdata_2023_05' AS transient_table_name
FROM fhvhv_tripdata_2023_05
WHERE trip_miles >= 0 AND base_passenger_fare >= 0 AND tolls >= 0 AND tips >= 0
