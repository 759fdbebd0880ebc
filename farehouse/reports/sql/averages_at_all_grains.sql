SELECT grain, period_start, coalesce(color, 'all') AS color, count(*) AS quantity,
    avg(total_amount) AS average_total_amount, avg(passenger_count) AS average_passenger_count
FROM (
    SELECT color, total_amount, passenger_count,
        unnest(['day', 'month', 'year', 'total']) AS grain,
        unnest([
            pickup_date, date_trunc('month', pickup_date), date_trunc('year', pickup_date), NULL
        ])::DATE AS period_start
    FROM accepted
    WHERE pickup_date IS NOT NULL
) AS periods
GROUP BY grain, period_start, ROLLUP (periods.color)
