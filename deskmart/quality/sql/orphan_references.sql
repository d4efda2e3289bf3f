-- Platform rows whose reference has no parent.
WITH links(model, column_name, row_id, missing_value, found) AS (
    SELECT 'stg_relationship_managers', 'partner_id', rm_id, partner_id,
           partner_id IN (SELECT partner_id FROM partners) FROM relationship_managers
    UNION ALL
    SELECT 'stg_entities', 'partner_id', entity_id, partner_id,
           partner_id IN (SELECT partner_id FROM partners) FROM entities
    UNION ALL
    SELECT 'stg_fund_closes', 'partner_id', close_id, partner_id,
           partner_id IN (SELECT partner_id FROM partners) FROM fund_closes
    UNION ALL
    SELECT 'stg_investors', 'entity_id', investor_id, entity_id,
           entity_id IN (SELECT entity_id FROM entities) FROM investors
    UNION ALL
    SELECT 'stg_investors', 'relationship_manager_id', investor_id, relationship_manager_id,
           relationship_manager_id IN (SELECT rm_id FROM relationship_managers) FROM investors
)
SELECT * EXCLUDE (found) FROM links WHERE missing_value IS NOT NULL AND NOT found
