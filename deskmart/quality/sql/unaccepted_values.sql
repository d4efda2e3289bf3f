-- Staged values outside their documented lists.
WITH cells(model, column_name, bad_value, accepted) AS (
    SELECT 'stg_tickets', 'status', status, ['open', 'pending', 'resolved', 'closed'] FROM $stg_tickets
    UNION ALL
    SELECT 'stg_tickets', 'priority', priority, ['low', 'medium', 'high', 'urgent'] FROM $stg_tickets
    UNION ALL
    SELECT 'stg_partners', 'partner_type', partner_type, ['wealth_manager', 'fund_manager', 'family_office']
    FROM $stg_partners
    UNION ALL
    SELECT 'stg_entities', 'entity_type', entity_type, ['individual', 'corporate', 'trust', 'pension_fund']
    FROM $stg_entities
    UNION ALL
    SELECT 'stg_entities', 'kyc_status', kyc_status, ['approved', 'pending', 'expired', 'rejected']
    FROM $stg_entities
    UNION ALL
    SELECT 'stg_fund_closes', 'close_status', close_status, ['upcoming', 'completed', 'cancelled']
    FROM $stg_fund_closes
)
SELECT model, column_name, bad_value, count(*) AS row_count
FROM cells WHERE NOT list_contains(accepted, bad_value) GROUP BY ALL
