SELECT pickup_zone, count(*) AS trips, count(*) FILTER (gap > 1800) AS long_gaps,
    max(gap) AS longest_gap_seconds,
    first(pickup_datetime ORDER BY gap DESC NULLS LAST, pickup_datetime) AS longest_gap_start
FROM (
    SELECT pickup_zone, pickup_datetime,
        (epoch_us(lead(pickup_datetime) OVER by_time) - epoch_us(pickup_datetime)) / 1e6 AS gap
    FROM accepted
    WHERE in_period AND pickup_zone IS NOT NULL
    WINDOW by_time AS (PARTITION BY pickup_zone ORDER BY pickup_datetime)
)
GROUP BY pickup_zone
HAVING trips >= 2
