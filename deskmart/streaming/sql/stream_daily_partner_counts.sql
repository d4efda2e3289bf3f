-- Tickets per day and partner.
SELECT created_at::DATE AS ticket_date, partner_id, count(*) AS ticket_count, count(investor_id) AS investor_tickets,
       count(rm_id) AS rm_tickets, count(*) FILTER (priority IN ('high', 'urgent')) AS high_priority_tickets
FROM $fct_tickets GROUP BY ALL
