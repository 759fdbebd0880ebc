-- The sum is taken to whole cents first, so that a tie is exact and rounds up.
SELECT 2023 AS year, month,
    round(round(sum(total_amount) * 100, 4) / count(*)) / 100 AS average_total_amount
FROM accepted
WHERE in_period AND color = 'yellow'
GROUP BY month
ORDER BY month DESC
