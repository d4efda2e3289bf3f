-- How tickets get their partner, by month and requester type.
SELECT f.ticket_month::DATE AS ticket_month, requester_type, count(*) AS ticket_count,
       count(*) FILTER (partner_resolution_source = 'email_match') AS email_match,
       count(*) FILTER (partner_resolution_source = 'label_fallback') AS label_fallback,
       count(*) FILTER (partner_resolution_source = 'unresolved') AS unresolved,
       count(partner_label_raw) FILTER (partner_resolution_source = 'unresolved') AS unresolved_with_label,
       (ticket_count - unresolved) / ticket_count AS attributed_share
FROM $fct_tickets f
GROUP BY 1, 2
