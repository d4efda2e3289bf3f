-- Pairs of a completed close and a ticket of its partner, by their distance in days.
WITH pairs AS (FROM $completed_close_tickets)
SELECT *, pair_count / nullif(close_count, 0) AS tickets_per_close
FROM (
    SELECT distance::INT AS day_offset, (SELECT count(DISTINCT close_id) FROM pairs) AS close_count,
           count(close_id) AS pair_count, count(*) FILTER (priority IN ('high', 'urgent')) AS high_priority_pairs
    FROM range(-60, 15) offsets(distance) LEFT JOIN pairs ON pairs.day_offset = distance
    GROUP BY distance
)
