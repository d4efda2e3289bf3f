-- The fact of the full export, with the current tickets from its newest creation date on.
WITH stored AS (
    FROM $fct_tickets
), loaded AS (
    FROM $fct_tickets_merge
    WHERE created_at >= (SELECT max(created_at) FROM stored) OR (SELECT max(created_at) FROM stored) IS NULL
)
FROM loaded UNION ALL FROM stored ANTI JOIN loaded USING (ticket_id)
