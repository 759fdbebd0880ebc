SELECT pickup_hour, passenger_count, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_hour) AS hour_share,
    avg(total_amount) AS average_total_amount
FROM accepted
WHERE in_period
GROUP BY pickup_hour, passenger_count
