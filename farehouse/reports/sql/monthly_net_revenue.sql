WITH standing AS (
    SELECT color, month, vendor_id, pickup_datetime, dropoff_datetime, pickup_zone, dropoff_zone,
        total_amount
    FROM accepted WHERE in_period
    EXCEPT ALL
    SELECT color, month, vendor_id, pickup_datetime, dropoff_datetime, pickup_zone, dropoff_zone,
        -total_amount
    FROM delivered WHERE total_amount < 0
)
SELECT color, make_date(2023, month, 1) AS pickup_month, trips, revenue,
    coalesce(net_trips, 0) AS net_trips, coalesce(net_revenue, 0) AS net_revenue
FROM (
    SELECT color, month, count(*) AS trips, sum(total_amount) AS revenue
    FROM accepted WHERE in_period GROUP BY ALL
)
LEFT JOIN (
    SELECT color, month, count(*) AS net_trips, sum(total_amount) AS net_revenue
    FROM standing GROUP BY ALL
) USING (color, month)
