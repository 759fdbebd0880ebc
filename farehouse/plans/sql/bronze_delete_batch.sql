SELECT transient_table_name, pickup_date, count(*) AS trips, sum(total_amount) AS total_amount
FROM accepted
WHERE color = 'yellow' AND transient_table_name <> 'yellow_tripdata_2023_02'
GROUP BY ALL
