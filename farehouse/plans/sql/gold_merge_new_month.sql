SELECT
    pickup_date, pickup_hour, color, count(*) AS quantity,
    sum(total_amount) AS total_amount, sum(passenger_count) AS passenger_count,
    CASE
        WHEN bool_and(file LIKE '%05') THEN 'insert'
        WHEN bool_or(file LIKE '%05') THEN 'update'
        ELSE 'keep'
    END AS merge_action
FROM accepted
GROUP BY ALL
