-- The ticket rate in each completed close's run-up against the 60 days before that.
SELECT close_id, partner_id, scheduled_close_date,
       count(*) FILTER (day_offset BETWEEN -30 AND -1) AS window_tickets,
       count(*) FILTER (day_offset BETWEEN -90 AND -31) AS baseline_tickets,
       count(*) FILTER (day_offset BETWEEN 0 AND 29) AS after_tickets,
       2 * window_tickets / nullif(baseline_tickets, 0) AS uplift
FROM $completed_close_tickets
GROUP BY 1, 2, 3
