-- Each completed, dated close of a partner with all of that partner's tickets, and their distance in days.
SELECT close_id, partner_id, scheduled_close_date, priority, created_at::DATE - scheduled_close_date AS day_offset
FROM $stg_fund_closes LEFT JOIN $fct_tickets USING (partner_id)
WHERE close_status = 'completed' AND scheduled_close_date IS NOT NULL AND partner_id IS NOT NULL
