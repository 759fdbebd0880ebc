SELECT transient_table_name, pickup_date, count(*) AS trips, sum(total_amount) AS total_amount
FROM accepted
GROUP BY ALL
