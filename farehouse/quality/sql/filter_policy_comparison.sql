SELECT policy, color, month, count(*) AS trips, avg(total_amount) AS average_total_amount
FROM (
    SELECT 'unfiltered' AS policy, * FROM delivered
    UNION ALL SELECT 'keep_nulls', * FROM delivered WHERE NOT has_negative
    UNION ALL SELECT 'standard', * FROM accepted
    UNION ALL
    SELECT 'strict', * FROM accepted
    WHERE least(congestion_surcharge, airport_fee, ehail_fee, 0) = 0
)
WHERE in_period
GROUP BY ALL
