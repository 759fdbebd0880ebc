SELECT color, payment_type, count(*) AS trips, count(*) FILTER (tip_amount > 0) AS tipped_trips,
    sum(total_amount) AS total_amount, sum(tip_amount) AS tip_amount,
    sum(tip_amount) / nullif(sum(fare_amount), 0) AS tip_rate
FROM accepted
GROUP BY color, payment_type
