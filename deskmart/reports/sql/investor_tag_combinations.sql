-- Investor tickets by whole tag string.
SELECT tags, count(ticket_id) AS ticket_count
FROM $fct_tickets WHERE investor_id IS NOT NULL GROUP BY ALL ORDER BY ticket_count DESC
