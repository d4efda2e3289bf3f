-- The unresolved tickets after all updates.
SELECT partner_id, priority, count(*) AS open_tickets, min(created_at) AS oldest_created_at
FROM $fct_tickets_merge WHERE NOT is_resolved GROUP BY ALL
