SELECT *, trips / sum(trips) OVER fleet_month AS trip_share,
    revenue / nullif(sum(revenue) OVER fleet_month, 0) AS revenue_share
FROM (
    SELECT color, month, vendor_id, count(*) AS trips, sum(total_amount) AS revenue
    FROM accepted WHERE in_period GROUP BY ALL
)
WINDOW fleet_month AS (PARTITION BY color, month)
