SELECT
    transient_table_name,
    count(file) AS landed_rows,
    count(*) FILTER (passes) AS accepted_rows,
    count(*) FILTER (has_negative) AS negative_rows,
    count(*) FILTER (has_null AND NOT has_negative) AS null_only_rows,
    sum(total_amount) FILTER (passes) AS accepted_amount,
    min(pickup_datetime) FILTER (passes) AS first_pickup,
    max(pickup_datetime) FILTER (passes) AS last_pickup
FROM batches
LEFT JOIN (SELECT *, NOT has_negative AND NOT has_null AS passes FROM delivered)
    USING (transient_table_name)
GROUP BY ALL
