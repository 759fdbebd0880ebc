WITH cells AS (
    SELECT *, CASE WHEN isfinite(value) THEN value END AS finite
    FROM (
        SELECT transient_table_name, file, unnest(guarded) AS value,
            unnest((SELECT names FROM guarded_names)) AS column_name
        FROM delivered
    )
)
SELECT
    transient_table_name, column_name,
    count(file) AS row_count, count(file) - count(value) AS null_count,
    count(*) FILTER (value < 0) AS negative_count, count(*) FILTER (value = 0) AS zero_count,
    count(DISTINCT finite) AS distinct_count, min(finite) AS min_value, max(finite) AS max_value,
    avg(finite) AS mean_value, stddev_samp(finite) AS stddev_value
FROM (SELECT *, unnest((SELECT names FROM guarded_names)) AS column_name FROM batches)
LEFT JOIN cells USING (transient_table_name, column_name)
GROUP BY ALL
