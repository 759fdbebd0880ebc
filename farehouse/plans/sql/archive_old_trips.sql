SELECT pickup_date, pickup_hour, color,
    CASE WHEN pickup_date < DATE '2023-03-15' THEN quantity ELSE 0 END AS archived_trips,
    quantity - archived_trips AS bronze_trips,
    quantity - archived_trips AS silver_trips,
    quantity, total_amount, passenger_count
FROM gold
