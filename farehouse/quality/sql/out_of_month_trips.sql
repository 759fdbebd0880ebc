SELECT transient_table_name,
    ((year(pickup_date) - 2023) * 12 + month - right(file, 2)::INT)::INT AS month_offset,
    count(*) AS trips, sum(total_amount) AS total_amount,
    count(*) / sum(count(*)) OVER (PARTITION BY transient_table_name) AS batch_share
FROM accepted
GROUP BY transient_table_name, month_offset
