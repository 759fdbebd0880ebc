SELECT pickup_zone, dropoff_zone, count(*) AS estimated_trips,
    (sum(count(*)) OVER ())::BIGINT AS all_trips
FROM accepted
WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL
GROUP BY pickup_zone, dropoff_zone
QUALIFY estimated_trips * 500 >= all_trips
