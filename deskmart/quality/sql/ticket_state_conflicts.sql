-- External tickets whose status and dates contradict each other.
SELECT ticket_id, 'resolved_without_date' AS conflict, status, created_at, resolved_at
FROM $external_tickets WHERE is_resolved AND resolved_at IS NULL
UNION ALL
SELECT ticket_id, 'date_without_resolution', status, created_at, resolved_at
FROM $external_tickets WHERE NOT is_resolved AND resolved_at IS NOT NULL
UNION ALL
SELECT ticket_id, 'resolved_before_created', status, created_at, resolved_at
FROM $external_tickets WHERE resolved_at < created_at
