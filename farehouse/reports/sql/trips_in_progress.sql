WITH changes AS (
    SELECT color, pickup_datetime AS instant, 1 AS change FROM accepted WHERE seconds > 0
    UNION ALL SELECT color, dropoff_datetime, -1 FROM accepted WHERE seconds > 0
    UNION ALL
    SELECT color, unnest(range(DATE '2023-01-01', DATE '2023-06-01', INTERVAL 1 DAY)), 0 FROM colors
),
levels AS (
    SELECT color, instant, sum(change) OVER (PARTITION BY color ORDER BY instant) AS under_way
    FROM changes
)
SELECT color, instant::DATE AS service_date, under_way::BIGINT AS peak_trips, instant AS peak_at
FROM levels
WHERE under_way > 0 AND service_date BETWEEN DATE '2023-01-01' AND DATE '2023-05-31'
QUALIFY row_number() OVER (PARTITION BY color, service_date ORDER BY under_way DESC, instant) = 1
