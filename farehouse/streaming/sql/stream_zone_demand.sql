SELECT pickup_zone, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS trips, sum(total_amount) AS total_amount
FROM (
    SELECT pickup_zone, total_amount,
        time_bucket(INTERVAL 30 MINUTE, pickup_datetime) - to_minutes(unnest([0, 30]))
            AS window_start
    FROM accepted
    WHERE pickup_zone IS NOT NULL AND pickup_datetime IS NOT NULL
)
GROUP BY pickup_zone, window_start
