-- Each active close with the tickets of the 30 days before it.
WITH runups AS (
    SELECT close_id, ticket_id, requester_type, priority, c.partner_id = t.partner_id AS own
    FROM $active_closes c
    LEFT JOIN $fct_tickets t ON created_at::DATE BETWEEN scheduled_close_date - 30 AND scheduled_close_date - 1
), counts AS (
    SELECT close_id,
           count(*) FILTER (own) AS tickets_30d_before_close_same_partner,
           count(ticket_id) AS tickets_30d_before_close_all_partners,
           count(*) FILTER (own AND requester_type = 'investor') AS investor_tickets_30d,
           count(*) FILTER (own AND requester_type = 'relationship_manager') AS rm_tickets_30d,
           count(*) FILTER (own AND priority IN ('high', 'urgent')) AS high_priority_tickets_30d
    FROM runups GROUP BY ALL
)
SELECT close_id, fund_id, fund_name, partner_id, partner_name, close_number, scheduled_close_date, close_status,
       total_committed_aum_gbp, (scheduled_close_date - DATE '2026-01-01')::INT AS days_until_close,
       counts.* EXCLUDE (close_id)
FROM $active_closes JOIN counts USING (close_id) LEFT JOIN $stg_partners USING (partner_id)
ORDER BY scheduled_close_date NULLS LAST
