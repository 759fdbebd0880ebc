SELECT color, count(*) FILTER (seconds < 0) AS violations
FROM colors LEFT JOIN accepted USING (color)
GROUP BY color
