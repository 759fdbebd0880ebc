SELECT color, date_trunc('month', pickup_date)::DATE AS pickup_month,
    make_date(2023, right(file, 2)::INT, 1) AS batch_month,
    count(*) OVER (PARTITION BY file, month) AS added_trips,
    count(*) OVER so_far AS trips,
    avg(total_amount) OVER so_far AS average_total_amount
FROM accepted
WHERE in_period
WINDOW so_far AS (PARTITION BY color, month ORDER BY file)
QUALIFY row_number() OVER (PARTITION BY file, month) = 1
