-- What each lookup would do to its left rows.
WITH matched(lookup, matches) AS (
    SELECT 'investor_entity', (SELECT count(*) FROM entities e WHERE e.entity_id = i.entity_id) FROM investors i
    UNION ALL
    SELECT 'ticket_investor', (SELECT count(*) FROM $stg_investors WHERE email = requester_email) FROM $stg_tickets
    UNION ALL
    SELECT 'ticket_manager', (SELECT count(*) FROM $stg_relationship_managers WHERE email = requester_email)
    FROM $stg_tickets
    UNION ALL
    SELECT 'ticket_label', (SELECT count(*) FROM partner_label_map WHERE partner_label_normalised = partner_label_raw)
    FROM $stg_tickets
    UNION ALL
    SELECT 'close_partner', (SELECT count(*) FROM partners p WHERE p.partner_id = c.partner_id) FROM fund_closes c
), lookups(lookup) AS (
    VALUES ('investor_entity'), ('ticket_investor'), ('ticket_manager'), ('ticket_label'), ('close_partner')
)
SELECT lookup, count(matches) AS left_rows, count(*) FILTER (matches = 0) AS unmatched_rows,
       count(*) FILTER (matches > 1) AS fanned_rows,
       coalesce(sum(matches), 0)::BIGINT + unmatched_rows AS result_rows, result_rows = left_rows AS grain_kept
FROM lookups LEFT JOIN matched USING (lookup)
GROUP BY lookup
