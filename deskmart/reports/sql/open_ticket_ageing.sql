-- Unresolved tickets by age on 2026-01-01.
SELECT partner_id, priority,
       CASE WHEN age > 90 THEN 'over_90' WHEN age > 30 THEN '31_to_90' WHEN age > 7 THEN '8_to_30'
            WHEN age IS NOT NULL THEN 'up_to_7' ELSE 'unknown' END AS age_band,
       count(*) AS open_tickets, max(age) AS oldest_days,
       first(ticket_id ORDER BY age DESC, ticket_id) AS oldest_ticket_id
FROM (SELECT *, (DATE '2026-01-01' - created_at::DATE)::INT AS age FROM $fct_tickets WHERE NOT is_resolved)
GROUP BY ALL
