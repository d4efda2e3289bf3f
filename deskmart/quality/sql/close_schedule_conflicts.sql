-- Active closes whose date, status and number contradict each other on 2026-01-01.
WITH siblings AS (
    SELECT own.close_id, own.close_number - other.close_number AS step,
           own.scheduled_close_date - other.scheduled_close_date AS days
    FROM $active_closes own JOIN $active_closes other ON own.fund_id = other.fund_id AND own.close_id <> other.close_id
), findings(close_id, "conflict") AS (
    SELECT close_id, 'undated' FROM $active_closes WHERE scheduled_close_date IS NULL
    UNION ALL SELECT close_id, 'upcoming_but_past' FROM $active_closes
              WHERE close_status = 'upcoming' AND scheduled_close_date < '2026-01-01'
    UNION ALL SELECT close_id, 'completed_in_future' FROM $active_closes
              WHERE close_status = 'completed' AND scheduled_close_date > '2026-01-01'
    UNION SELECT close_id, 'repeated_number' FROM siblings WHERE step = 0
    UNION SELECT close_id, 'before_lower_number' FROM siblings WHERE step > 0 AND days < 0
)
SELECT findings.*, fund_id, close_number, scheduled_close_date, close_status
FROM findings JOIN $stg_fund_closes USING (close_id)
