-- Each ticket in its newest version.
SELECT DISTINCT ON (ticket_id) * EXCLUDE (exported_at)
FROM (FROM tickets UNION ALL BY NAME FROM ticket_updates)
ORDER BY ticket_id, updated_at DESC NULLS LAST, update_id DESC
