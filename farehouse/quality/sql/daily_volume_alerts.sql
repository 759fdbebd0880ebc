WITH calendar AS (
    SELECT color, unnest(range(DATE '2023-01-08', DATE '2023-06-01', INTERVAL 1 DAY))::DATE AS day
    FROM colors
)
SELECT calendar.color, day AS pickup_date,
    count(*) FILTER (accepted.pickup_date = day) AS trips,
    count(*) FILTER (accepted.pickup_date < day) / 7 AS baseline,
    CASE WHEN trips < baseline / 2 THEN 'low' WHEN trips > baseline * 1.5 THEN 'high' ELSE 'ok' END
        AS status
FROM calendar
LEFT JOIN accepted
    ON accepted.color = calendar.color AND accepted.pickup_date BETWEEN day - 7 AND day
GROUP BY calendar.color, day
