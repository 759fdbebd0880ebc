SELECT days.color, days.pickup_date, days.trips, count(*) AS week_trips,
    avg(total_amount) AS average_total_amount, avg(passenger_count) AS average_passenger_count
FROM (SELECT color, pickup_date, count(*) AS trips FROM accepted GROUP BY ALL) AS days
JOIN accepted ON accepted.color = days.color
    AND accepted.pickup_date BETWEEN days.pickup_date - 6 AND days.pickup_date
GROUP BY ALL
