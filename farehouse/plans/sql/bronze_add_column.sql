SELECT transient_table_name, count(*) AS trips, count(revision_note) AS noted_trips,
    coalesce(sum(length(revision_note)), 0)::BIGINT AS note_characters
FROM accepted_after_correction
WHERE color = 'yellow'
GROUP BY ALL
