-- Runs of at least three tickets of one address, each at most three days after the one before.
WITH gaps AS (
    SELECT requester_email, priority, created_at::DATE AS day,
           day - lag(day) OVER (PARTITION BY requester_email ORDER BY day) AS gap
    FROM $external_tickets WHERE requester_email <> '' AND created_at IS NOT NULL
)
SELECT requester_email, min(day) AS first_day, max(day) AS last_day, count(*) AS ticket_count,
       count(*) FILTER (priority IN ('high', 'urgent')) AS high_priority_tickets
FROM (SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY requester_email ORDER BY day) AS burst FROM gaps)
GROUP BY requester_email, burst HAVING count(*) >= 3
