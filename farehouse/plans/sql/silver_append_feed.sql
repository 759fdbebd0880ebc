SELECT * FROM gold
UNION ALL
SELECT pickup_datetime::DATE, hour(pickup_datetime)::INT, 'fhvhv', count(*),
    sum(base_passenger_fare + tolls + tips), NULL
FROM fhvhv_tripdata_2023_05
WHERE trip_miles >= 0 AND base_passenger_fare >= 0 AND tolls >= 0 AND tips >= 0
GROUP BY 1, 2
