-- The run-up counts of the upcoming closes.
SELECT close_id, partner_id, scheduled_close_date, COLUMNS('30d')
FROM $fct_ticket_volume_by_close WHERE close_status = 'upcoming'
