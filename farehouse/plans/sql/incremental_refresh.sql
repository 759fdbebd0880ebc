SELECT transient_table_name, file AS file_name, CASE WHEN file LIKE '%05' THEN 2 ELSE 1 END AS run,
    count(*) AS trips, sum(total_amount) AS total_amount
FROM accepted_after_correction
GROUP BY ALL
