SELECT
    color, transient_table_name, vendor_id, pickup_datetime, dropoff_datetime, total_amount,
    coalesce(array_to_string([names[i] FOR i IN range(1, 10) IF guarded[i] < 0], ','), '')
        AS negative_columns,
    coalesce(array_to_string([names[i] FOR i IN range(1, 10) IF guarded[i] IS NULL], ','), '')
        AS null_columns
FROM (SELECT *, (SELECT names FROM guarded_names) AS names FROM delivered)
WHERE has_negative OR has_null
