-- The size and test results of each of the ten models.
WITH sizes(model, layer, "materialized", row_count) AS (
              SELECT 'stg_tickets', 'staging', 'view', count(*) FROM tickets
    UNION ALL SELECT 'stg_partners', 'staging', 'view', count(*) FROM partners
    UNION ALL SELECT 'stg_relationship_managers', 'staging', 'view', count(*) FROM relationship_managers
    UNION ALL SELECT 'stg_investors', 'staging', 'view', count(*) FROM investors
    UNION ALL SELECT 'stg_entities', 'staging', 'view', count(*) FROM entities
    UNION ALL SELECT 'stg_fund_closes', 'staging', 'view', count(*) FROM fund_closes
    UNION ALL SELECT 'partner_label_map', 'seeds', 'table', count(*) FROM partner_label_map
    UNION ALL SELECT 'dim_requesters', 'marts', 'table', count(*) FROM $dim_requesters
    UNION ALL SELECT 'fct_tickets', 'marts', 'table', count(*) FROM $fct_tickets
    UNION ALL SELECT 'fct_ticket_volume_by_close', 'marts', 'table', count(*) FROM $active_closes
)
SELECT sizes.*, count(*) AS tests_run, count(*) FILTER (NOT passed) AS tests_failed
FROM sizes JOIN $run_declared_tests USING (model)
GROUP BY ALL
