SELECT color, month(pickup_date)::INT AS month,
    row_number() OVER (
        PARTITION BY color, month(pickup_date) ORDER BY quantity DESC, pickup_date, pickup_hour
    )::INT AS place,
    pickup_date, pickup_hour, quantity, total_amount
FROM gold
WHERE pickup_date BETWEEN DATE '2023-01-01' AND DATE '2023-05-31'
QUALIFY place <= 10
