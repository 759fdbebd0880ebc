WITH months AS (
    SELECT color, month, count(*) AS trips, sum(total_amount) AS revenue
    FROM accepted WHERE in_period GROUP BY ALL
)
SELECT this.*,
    sum(this.revenue) OVER (PARTITION BY this.color ORDER BY this.month) AS revenue_to_date,
    this.revenue / nullif(previous.revenue, 0) AS growth_ratio
FROM months AS this
LEFT JOIN months AS previous ON previous.color = this.color AND previous.month = this.month - 1
