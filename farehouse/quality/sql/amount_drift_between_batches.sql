WITH comparisons AS (
    SELECT transient_table_name AS later,
        unnest([later, left(later, -1) || (right(later, 1)::INT - 1)]) AS file
    FROM batches WHERE transient_table_name NOT LIKE '%01'
),
amounts AS (
    SELECT later, total_amount,
        count(total_amount) FILTER (file = later) AS own,
        count(total_amount) FILTER (file <> later) AS earlier
    FROM comparisons LEFT JOIN (FROM accepted WHERE isfinite(total_amount)) USING (file)
    GROUP BY ALL
),
shares AS (
    SELECT later,
        (sum(own) OVER comparison)::BIGINT AS trips,
        (sum(earlier) OVER comparison)::BIGINT AS previous_trips,
        sum(own) OVER up_to_amount / nullif(trips, 0)
            - sum(earlier) OVER up_to_amount / nullif(previous_trips, 0) AS gap
    FROM amounts
    WINDOW comparison AS (PARTITION BY later),
        up_to_amount AS (PARTITION BY later ORDER BY total_amount)
)
SELECT later AS transient_table_name, trips, previous_trips, max(abs(gap)) AS max_share_gap
FROM shares
GROUP BY ALL
