WITH routes AS (
    SELECT color, month, pickup_zone, dropoff_zone, count(*) AS trips, sum(total_amount) AS amount
    FROM accepted WHERE in_period GROUP BY ALL
),
months AS (SELECT color, month, sum(amount) / sum(trips) AS mean FROM routes GROUP BY ALL),
prices AS (
    SELECT now.color, now.month, count(*) AS shared_routes,
        sum(earlier.trips * now.amount / now.trips) / nullif(sum(earlier.amount), 0) AS price_index
    FROM routes AS now
    JOIN routes AS earlier ON earlier.color = now.color AND earlier.month = now.month - 1
        AND earlier.pickup_zone IS NOT DISTINCT FROM now.pickup_zone
        AND earlier.dropoff_zone IS NOT DISTINCT FROM now.dropoff_zone
    GROUP BY ALL
)
SELECT now.color, now.month::INT AS month, now.mean / nullif(earlier.mean, 0) AS average_ratio,
    coalesce(shared_routes, 0) AS shared_routes, price_index,
    average_ratio / nullif(price_index, 0) AS mix_index
FROM months AS now
JOIN months AS earlier ON earlier.color = now.color AND earlier.month = now.month - 1
LEFT JOIN prices ON prices.color = now.color AND prices.month = now.month
