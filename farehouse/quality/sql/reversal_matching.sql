WITH reversed AS (
    SELECT color, vendor_id, pickup_datetime, dropoff_datetime, pickup_zone, dropoff_zone,
        -total_amount AS amount, count(*) AS reversals
    FROM delivered WHERE total_amount < 0 GROUP BY ALL
),
matched AS (
    SELECT reversed.*, count(accepted.file) AS originals
    FROM reversed
    LEFT JOIN accepted ON accepted.color = reversed.color AND accepted.total_amount = amount
        AND accepted.vendor_id IS NOT DISTINCT FROM reversed.vendor_id
        AND accepted.pickup_datetime IS NOT DISTINCT FROM reversed.pickup_datetime
        AND accepted.dropoff_datetime IS NOT DISTINCT FROM reversed.dropoff_datetime
        AND accepted.pickup_zone IS NOT DISTINCT FROM reversed.pickup_zone
        AND accepted.dropoff_zone IS NOT DISTINCT FROM reversed.dropoff_zone
    GROUP BY ALL
)
SELECT *, least(reversals, originals) AS cancelled FROM matched
