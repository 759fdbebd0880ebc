SELECT pickup_zone,
    row_number() OVER (PARTITION BY pickup_zone ORDER BY count(*) DESC, dropoff_zone)::INT AS place,
    dropoff_zone, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_zone) AS origin_share,
    avg(total_amount) AS average_total_amount
FROM accepted
WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
GROUP BY pickup_zone, dropoff_zone
QUALIFY place <= 3
