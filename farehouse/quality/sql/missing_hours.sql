WITH empty AS (
    SELECT color, unnest(range(DATE '2023-01-01', DATE '2023-06-01', INTERVAL 1 HOUR)) AS hour_start
    FROM colors
    EXCEPT SELECT color, date_trunc('hour', pickup_datetime) FROM accepted
)
SELECT color, min(hour_start) AS gap_start, max(hour_start) + INTERVAL 1 HOUR AS gap_end,
    count(*) AS hours
FROM (
    SELECT *,
        hour_start - to_hours(row_number() OVER (PARTITION BY color ORDER BY hour_start)) AS run
    FROM empty
)
GROUP BY color, run
