-- Staged key values that occur more than once.
WITH cells(model, column_name, key_value) AS (
              SELECT 'stg_tickets', 'ticket_id', ticket_id::VARCHAR FROM tickets
    UNION ALL SELECT 'stg_partners', 'partner_id', partner_id FROM partners
    UNION ALL SELECT 'stg_relationship_managers', 'rm_id', rm_id FROM relationship_managers
    UNION ALL SELECT 'stg_relationship_managers', 'email', email FROM $stg_relationship_managers
    UNION ALL SELECT 'stg_investors', 'investor_id', investor_id FROM investors
    UNION ALL SELECT 'stg_investors', 'email', email FROM $stg_investors
    UNION ALL SELECT 'stg_entities', 'entity_id', entity_id FROM entities
    UNION ALL SELECT 'stg_fund_closes', 'close_id', close_id FROM fund_closes
)
SELECT *, count(*) AS row_count FROM cells WHERE key_value IS NOT NULL GROUP BY ALL HAVING row_count > 1
