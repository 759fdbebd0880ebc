SELECT zone_id, date_trunc('hour', instant) AS hour_start,
    count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs,
    dropoffs - pickups AS net_inflow,
    coalesce(sum(total_amount) FILTER (is_pickup), 0) AS pickup_amount
FROM (
    SELECT pickup_zone AS zone_id, pickup_datetime AS instant, true AS is_pickup, total_amount
    FROM accepted
    UNION ALL SELECT dropoff_zone, dropoff_datetime, false, total_amount FROM accepted
)
WHERE zone_id IS NOT NULL AND instant IS NOT NULL
GROUP BY zone_id, hour_start
