-- Investors and their tickets per segment.
SELECT e.kyc_status, e.entity_type, relationship_manager_id IS NULL AS self_directed,
       count(DISTINCT i.investor_id) AS investor_count, count(DISTINCT f.investor_id) AS investors_with_tickets,
       count(ticket_id) AS ticket_count, investors_with_tickets / investor_count AS contact_rate,
       ticket_count / investor_count AS tickets_per_investor
FROM investors i
LEFT JOIN $stg_entities e USING (entity_id)
LEFT JOIN $fct_tickets f ON f.investor_id = i.investor_id
GROUP BY 1, 2, 3
