SELECT color, vendor_id, pickup_date, count(*) AS trips,
    count(*) FILTER (seconds < 0) AS violations, violations / trips AS violation_rate,
    -min(seconds) AS worst_seconds
FROM accepted
GROUP BY color, vendor_id, pickup_date
HAVING violations > 0
