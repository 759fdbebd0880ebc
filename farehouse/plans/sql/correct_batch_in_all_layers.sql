WITH stored AS (
    SELECT 'transient' AS layer, color, 1 AS quantity, total_amount, passenger_count
    FROM all_rows WHERE file <> 'yellow_tripdata_2023_03'
    UNION ALL
    SELECT unnest(['bronze', 'silver']), color, 1, total_amount, passenger_count
    FROM accepted_after_correction
    UNION ALL
    SELECT 'gold', color, quantity, total_amount, passenger_count FROM gold_after_correction
)
SELECT layer, color, count(quantity) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS trips,
    sum(total_amount) AS total_amount, sum(passenger_count) AS passenger_count
FROM (SELECT unnest(['transient', 'bronze', 'silver', 'gold']) AS layer, color FROM colors)
LEFT JOIN stored USING (layer, color)
GROUP BY ALL
