SELECT
    coalesce(later.pickup_date, earlier.pickup_date) AS pickup_date,
    coalesce(later.pickup_hour, earlier.pickup_hour) AS pickup_hour,
    CASE
        WHEN earlier.quantity IS NULL THEN 'insert'
        WHEN later.quantity IS NULL THEN 'delete'
        ELSE 'update'
    END AS merge_action,
    coalesce(earlier.quantity, 0) AS old_quantity,
    coalesce(later.quantity, 0) AS quantity,
    later.total_amount,
    later.passenger_count
FROM (SELECT * FROM gold WHERE color = 'yellow') AS earlier
FULL JOIN (SELECT * FROM gold_after_correction WHERE color = 'yellow') AS later
    ON earlier.pickup_date IS NOT DISTINCT FROM later.pickup_date
    AND earlier.pickup_hour IS NOT DISTINCT FROM later.pickup_hour
WHERE earlier.quantity IS DISTINCT FROM later.quantity
    OR (earlier.total_amount <> later.total_amount
        AND abs(earlier.total_amount - later.total_amount) > 0.005)
    OR (earlier.passenger_count <> later.passenger_count
        AND abs(earlier.passenger_count - later.passenger_count) > 0.005)
