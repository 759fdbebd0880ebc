SELECT color, pickup_date, 'silver' AS stale_layer,
    count(*) FILTER (corrected) AS bronze_trips,
    count(*) FILTER (NOT corrected) AS silver_trips,
    count(*) FILTER (NOT corrected) AS gold_trips
FROM (
    SELECT *, true AS corrected FROM accepted_after_correction
    UNION ALL SELECT *, false FROM accepted
)
GROUP BY color, pickup_date
HAVING bronze_trips <> silver_trips
    OR round(sum(total_amount) FILTER (corrected), 2)
        <> round(sum(total_amount) FILTER (NOT corrected), 2)
    OR sum(passenger_count) FILTER (corrected) <> sum(passenger_count) FILTER (NOT corrected)
