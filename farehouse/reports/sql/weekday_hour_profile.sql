WITH weekdays AS (
    SELECT isodow(day)::INT AS weekday, count(*) AS dates
    FROM range(DATE '2023-01-01', DATE '2023-06-01', INTERVAL 1 DAY) AS calendar (day)
    GROUP BY ALL
)
SELECT color, weekday, pickup_hour, count(*) AS trips, count(*) / dates AS trips_per_day,
    avg(passenger_count) AS average_passenger_count, avg(total_amount) AS average_total_amount
FROM accepted JOIN weekdays ON weekday = isodow(pickup_date)
WHERE in_period
GROUP BY color, weekday, pickup_hour, dates
