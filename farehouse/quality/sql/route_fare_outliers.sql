SELECT color, pickup_datetime, pickup_zone, dropoff_zone, total_amount,
    count(*) OVER route AS route_trips, median(total_amount) OVER route AS route_median
FROM accepted
WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL AND isfinite(total_amount)
WINDOW route AS (PARTITION BY pickup_zone, dropoff_zone)
QUALIFY route_trips >= 5 AND total_amount - 4 * route_median > 0.005
