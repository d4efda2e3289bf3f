-- Each ticket with the first later close of its partner.
SELECT ticket_id, first(c.close_id ORDER BY c.scheduled_close_date, c.close_id) AS close_id,
       min(c.scheduled_close_date) AS scheduled_close_date,
       min(c.scheduled_close_date - created_at::DATE)::INT AS days_to_close,
       count(*) FILTER (c.scheduled_close_date - created_at::DATE <= 30) AS closes_within_30d
FROM $fct_tickets t
LEFT JOIN $active_closes c ON c.partner_id = t.partner_id AND c.scheduled_close_date > created_at::DATE
GROUP BY ticket_id
