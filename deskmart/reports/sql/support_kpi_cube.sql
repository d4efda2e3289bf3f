-- Support figures over all 16 groupings of four dimensions.
SELECT grouping(ticket_month, partner_type, requester_type, priority)::INT AS totalled,
       ticket_month, partner_type, requester_type, priority, count(*) AS ticket_count,
       count(*) FILTER (is_resolved) AS resolved_tickets, count(DISTINCT requester_email) AS requester_count,
       avg(resolution_time_hours) FILTER (is_resolved) AS avg_resolution_hours
FROM (SELECT * REPLACE (ticket_month::DATE AS ticket_month) FROM $fct_tickets)
GROUP BY CUBE (ticket_month, partner_type, requester_type, priority)
HAVING count(*) > 0
