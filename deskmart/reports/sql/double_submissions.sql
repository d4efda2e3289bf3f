-- External tickets within an hour of the previous one with the same address and subject.
SELECT ticket_id, requester_email, lag(ticket_id) OVER alike AS previous_ticket_id,
       date_diff('second', lag(created_ts) OVER alike, created_ts) AS gap_seconds
FROM $external_tickets JOIN $ticket_clock_times USING (ticket_id)
WHERE requester_email <> '' AND subject <> '' AND created_ts IS NOT NULL
WINDOW alike AS (PARTITION BY requester_email, lower(subject) ORDER BY created_ts, ticket_id)
QUALIFY gap_seconds <= 3600
