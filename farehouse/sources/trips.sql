-- The layers of January to May 2023 in DuckDB SQL. Every statement of expected results starts here.
WITH yellow_files AS (
    SELECT *, 'yellow_tripdata_2023_01' AS file FROM yellow_tripdata_2023_01
    UNION ALL BY NAME SELECT *, 'yellow_tripdata_2023_02' AS file FROM yellow_tripdata_2023_02
    UNION ALL BY NAME SELECT *, 'yellow_tripdata_2023_03' AS file FROM yellow_tripdata_2023_03
    UNION ALL BY NAME SELECT *, 'yellow_tripdata_2023_04' AS file FROM yellow_tripdata_2023_04
    UNION ALL BY NAME SELECT *, 'yellow_tripdata_2023_05' AS file FROM yellow_tripdata_2023_05
    UNION ALL BY NAME SELECT *, 'yellow_resent_2023_03' AS file FROM yellow_resent_2023_03
),
green_files AS (
    SELECT *, 'green_tripdata_2023_01' AS file FROM green_tripdata_2023_01
    UNION ALL BY NAME SELECT *, 'green_tripdata_2023_02' AS file FROM green_tripdata_2023_02
    UNION ALL BY NAME SELECT *, 'green_tripdata_2023_03' AS file FROM green_tripdata_2023_03
    UNION ALL BY NAME SELECT *, 'green_tripdata_2023_04' AS file FROM green_tripdata_2023_04
    UNION ALL BY NAME SELECT *, 'green_tripdata_2023_05' AS file FROM green_tripdata_2023_05
),
all_files AS (
    SELECT * RENAME (
        tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime
    ) FROM yellow_files
    UNION ALL BY NAME
    SELECT * RENAME (
        lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime
    ) FROM green_files
),
all_rows AS (
    SELECT
        file,
        split_part(file, '_', 1) AS color,
        replace(file, 'resent', 'tripdata') AS transient_table_name,
        VendorID::BIGINT AS vendor_id,
        pickup_datetime::DATE AS pickup_date,
        hour(pickup_datetime)::INT AS pickup_hour,
        month(pickup_datetime)::INT AS month,
        pickup_date BETWEEN DATE '2023-01-01' AND DATE '2023-05-31' AS in_period,
        pickup_datetime,
        dropoff_datetime,
        (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 AS seconds,
        PULocationID::BIGINT AS pickup_zone,
        DOLocationID::BIGINT AS dropoff_zone,
        passenger_count::DOUBLE AS passenger_count,
        trip_distance,
        RatecodeID::DOUBLE AS rate_code,
        store_and_fwd_flag,
        payment_type::DOUBLE AS payment_type,
        trip_type::DOUBLE AS trip_type,
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
        congestion_surcharge, airport_fee, ehail_fee, total_amount, revision_note,
        [
            passenger_count, trip_distance, fare_amount, extra, mta_tax,
            tip_amount, tolls_amount, improvement_surcharge, total_amount
        ] AS guarded,
        coalesce(list_min(guarded) < 0, false) AS has_negative,
        list_count(guarded) < 9 AS has_null
    FROM all_files
),
guarded_names AS (
    SELECT [
        'passenger_count', 'trip_distance', 'fare_amount', 'extra', 'mta_tax',
        'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount'
    ] AS names
),
colors AS (SELECT unnest(['green', 'yellow']) AS color),
batches AS (
    SELECT color || '_tripdata_2023_0' || unnest([1, 2, 3, 4, 5]) AS transient_table_name
    FROM colors
),
delivered AS (SELECT * FROM all_rows WHERE file <> 'yellow_resent_2023_03'),
accepted AS (SELECT * FROM delivered WHERE NOT has_negative AND NOT has_null),
accepted_after_correction AS (
    SELECT * FROM all_rows
    WHERE file <> 'yellow_tripdata_2023_03' AND NOT has_negative AND NOT has_null
),
gold AS (
    SELECT pickup_date, pickup_hour, color, count(*) AS quantity,
        sum(total_amount) AS total_amount, sum(passenger_count) AS passenger_count
    FROM accepted GROUP BY ALL
),
gold_after_correction AS (
    SELECT pickup_date, pickup_hour, color, count(*) AS quantity,
        sum(total_amount) AS total_amount, sum(passenger_count) AS passenger_count
    FROM accepted_after_correction GROUP BY ALL
)
