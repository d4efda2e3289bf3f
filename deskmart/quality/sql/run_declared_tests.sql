-- The failures of each declared column test. A name is 'model column kind'.
WITH measured AS (
    UNPIVOT (SELECT count(*) - count(ticket_id) AS "stg_tickets ticket_id not_null",
                    count(*) - count(requester_email) AS "stg_tickets requester_email not_null",
                    0 AS "stg_tickets ticket_id unique",
                    0 AS "stg_tickets status accepted_values",
                    0 AS "stg_tickets priority accepted_values"
             FROM tickets) ON COLUMNS(*)
    UNION ALL
    UNPIVOT (SELECT count(*) - count(partner_id) AS "stg_partners partner_id not_null",
                    0 AS "stg_partners partner_id unique",
                    0 AS "stg_partners partner_type accepted_values"
             FROM partners) ON COLUMNS(*)
    UNION ALL
    UNPIVOT (SELECT count(*) - count(rm_id) AS "stg_relationship_managers rm_id not_null",
                    count(*) - count(email) AS "stg_relationship_managers email not_null",
                    count(*) - count(partner_id) AS "stg_relationship_managers partner_id not_null",
                    0 AS "stg_relationship_managers rm_id unique",
                    0 AS "stg_relationship_managers email unique",
                    0 AS "stg_relationship_managers partner_id relationships"
             FROM relationship_managers) ON COLUMNS(*)
    UNION ALL
    UNPIVOT (SELECT count(*) - count(investor_id) AS "stg_investors investor_id not_null",
                    count(*) - count(email) AS "stg_investors email not_null",
                    count(*) - count(entity_id) AS "stg_investors entity_id not_null",
                    0 AS "stg_investors investor_id unique",
                    0 AS "stg_investors email unique",
                    0 AS "stg_investors entity_id relationships"
             FROM investors) ON COLUMNS(*)
    UNION ALL
    UNPIVOT (SELECT count(*) - count(entity_id) AS "stg_entities entity_id not_null",
                    count(*) - count(partner_id) AS "stg_entities partner_id not_null",
                    0 AS "stg_entities entity_id unique",
                    0 AS "stg_entities partner_id relationships",
                    0 AS "stg_entities entity_type accepted_values",
                    0 AS "stg_entities kyc_status accepted_values"
             FROM entities) ON COLUMNS(*)
    UNION ALL
    UNPIVOT (SELECT count(*) - count(close_id) AS "stg_fund_closes close_id not_null",
                    count(*) - count(partner_id) AS "stg_fund_closes partner_id not_null",
                    0 AS "stg_fund_closes close_id unique",
                    0 AS "stg_fund_closes partner_id relationships",
                    0 AS "stg_fund_closes close_status accepted_values"
             FROM fund_closes) ON COLUMNS(*)
    UNION ALL
    UNPIVOT (SELECT count(*) - count(label) AS "partner_label_map partner_label_normalised not_null",
                    count(*) - count(partner_id) AS "partner_label_map partner_id not_null",
                    count(*) - count(canonical_partner_name) AS "partner_label_map canonical_partner_name not_null",
                    count(DISTINCT label) FILTER (copies > 1) AS "partner_label_map partner_label_normalised unique"
             FROM (SELECT *, partner_label_normalised AS label, count(*) OVER (PARTITION BY label) AS copies
                   FROM partner_label_map)) ON COLUMNS(*)
    UNION ALL
    UNPIVOT (SELECT count(*) - count(requester_email) AS "dim_requesters requester_email not_null",
                    count(*) - count(requester_type) AS "dim_requesters requester_type not_null",
                    count(DISTINCT requester_email) FILTER (copies > 1) AS "dim_requesters requester_email unique",
                    count(DISTINCT requester_type) FILTER (requester_type NOT IN (
                        'investor', 'relationship_manager', 'internal', 'unknown_personal', 'unknown_business'
                    )) AS "dim_requesters requester_type accepted_values"
             FROM (SELECT *, count(*) OVER (PARTITION BY requester_email) AS copies
                   FROM $dim_requesters)) ON COLUMNS(*)
    UNION ALL
    UNPIVOT (SELECT count(*) - count(ticket_id) AS "fct_tickets ticket_id not_null",
                    count(DISTINCT ticket_id) FILTER (copies > 1) AS "fct_tickets ticket_id unique",
                    count(DISTINCT requester_type) FILTER (requester_type NOT IN (
                        'investor', 'relationship_manager', 'unknown_personal', 'unknown_business'
                    )) AS "fct_tickets requester_type accepted_values",
                    count(DISTINCT partner_resolution_source) FILTER (partner_resolution_source NOT IN (
                        'email_match', 'label_fallback', 'unresolved'
                    )) AS "fct_tickets partner_resolution_source accepted_values"
             FROM (SELECT *, count(*) OVER (PARTITION BY ticket_id) AS copies FROM $fct_tickets)) ON COLUMNS(*)
    UNION ALL
    UNPIVOT (SELECT count(*) - count(close_id) AS "fct_ticket_volume_by_close close_id not_null",
                    count(DISTINCT close_id) FILTER (copies > 1) AS "fct_ticket_volume_by_close close_id unique"
             FROM (SELECT *, count(*) OVER (PARTITION BY close_id) AS copies FROM $active_closes)) ON COLUMNS(*)
), findings(model, column_name, test_kind, failures) AS (
    SELECT split_part(name, ' ', 1), split_part(name, ' ', 2), split_part(name, ' ', 3), value FROM measured
    -- The tests that start from 0 above get one failure for each of these findings.
    UNION ALL SELECT model, column_name, 'unique', 1 FROM $duplicate_keys
    UNION ALL SELECT model, column_name, 'accepted_values', 1 FROM $unaccepted_values
    UNION ALL SELECT model, column_name, 'relationships', 1 FROM $orphan_references
              WHERE column_name <> 'relationship_manager_id'
)
SELECT model, column_name, test_kind, sum(f.failures)::BIGINT AS failures, sum(f.failures) = 0 AS passed
FROM findings f GROUP BY ALL
