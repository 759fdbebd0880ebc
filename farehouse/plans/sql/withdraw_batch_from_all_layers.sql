WITH remaining AS (SELECT * FROM accepted WHERE file <> 'yellow_tripdata_2023_02'),
stored AS (
    SELECT 'transient' AS layer, color, 1 AS quantity, total_amount, passenger_count FROM delivered
    UNION ALL
    SELECT unnest(['bronze', 'silver']), color, 1, total_amount, passenger_count FROM remaining
    UNION ALL
    SELECT 'gold', color, count(*), sum(total_amount), sum(passenger_count)
    FROM remaining GROUP BY color, pickup_date, pickup_hour
)
SELECT layer, color, count(quantity) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS trips,
    sum(total_amount) AS total_amount, sum(passenger_count) AS passenger_count
FROM (SELECT unnest(['transient', 'bronze', 'silver', 'gold']) AS layer, color FROM colors)
LEFT JOIN stored USING (layer, color)
GROUP BY ALL
