SELECT transient_table_name, vendor_id, count(*) AS checked_rows,
    count(*) FILTER (gap > 0.005) AS total_too_high,
    count(*) FILTER (gap < -0.005) AS total_too_low,
    coalesce(sum(abs(gap)) FILTER (abs(gap) > 0.005), 0) AS absolute_gap
FROM (
    SELECT *, total_amount - list_sum([
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
        congestion_surcharge, airport_fee, ehail_fee, 0
    ]) AS gap
    FROM delivered
)
WHERE isfinite(gap)
GROUP BY ALL
