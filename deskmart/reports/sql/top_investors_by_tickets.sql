-- Investor tickets by investor and partner name.
SELECT investor_name, partner_name, count(ticket_id) AS ticket_count
FROM $fct_tickets WHERE investor_id IS NOT NULL GROUP BY ALL ORDER BY ticket_count DESC
