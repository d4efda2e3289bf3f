-- The tickets of the 7, 14, 30, 60 and 90 days before each active close.
SELECT close_id, window_days, count(*) FILTER (t.partner_id = c.partner_id) AS same_partner_tickets,
       count(ticket_id) AS all_partner_tickets,
       count(*) FILTER (t.partner_id = c.partner_id AND priority IN ('high', 'urgent')) AS high_priority_tickets
FROM (SELECT *, unnest([7, 14, 30, 60, 90]) AS window_days FROM $active_closes) c
LEFT JOIN $fct_tickets t
  ON created_at::DATE BETWEEN scheduled_close_date - window_days AND scheduled_close_date - 1
GROUP BY close_id, window_days
