SELECT color, pickup_date, count(*) AS silver_trips, count(*) AS gold_trips,
    count(revision_note) AS noted_trips,
    coalesce(sum(length(revision_note)), 0)::BIGINT AS note_characters
FROM (
    SELECT color, pickup_date, revision_note FROM accepted_after_correction
    UNION ALL
    SELECT 'fhvhv', pickup_datetime::DATE, NULL FROM fhvhv_tripdata_2023_05
    WHERE trip_miles >= 0 AND base_passenger_fare >= 0 AND tolls >= 0 AND tips >= 0
)
GROUP BY ALL
