SELECT day(pickup_date)::INT AS day, pickup_hour,
    round(sum(passenger_count) * 100 / count(*)) / 100 AS average_passenger_count
FROM accepted
WHERE in_period AND month = 5
GROUP BY ALL
ORDER BY day DESC, pickup_hour DESC
