-- Unapproved investors with unresolved tickets whose partner has a close on 2026-01-01 or in the 30 days after.
SELECT investor_id, full_name AS investor_name, kyc_status AS investor_kyc_status,
       relationship_manager_id AS investor_rm_id, e.partner_id,
       count(DISTINCT ticket_id) AS open_tickets, min(t.created_at)::DATE AS waiting_since,
       min(scheduled_close_date) AS next_close_date
FROM $stg_investors
JOIN $stg_entities e USING (entity_id)
JOIN $stg_fund_closes c ON c.partner_id = e.partner_id
JOIN $fct_tickets t USING (investor_id)
WHERE NOT is_resolved AND coalesce(kyc_status, '') <> 'approved'
  AND close_status = 'upcoming' AND scheduled_close_date BETWEEN '2026-01-01' AND '2026-01-31'
GROUP BY ALL
