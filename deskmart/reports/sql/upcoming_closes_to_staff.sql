-- The upcoming closes of the 60 days from 2026-01-01.
SELECT fund_name, partner_name, scheduled_close_date, days_until_close,
       tickets_30d_before_close_same_partner, high_priority_tickets_30d
FROM $fct_ticket_volume_by_close
WHERE scheduled_close_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-01' + 60 AND close_status = 'upcoming'
ORDER BY scheduled_close_date
