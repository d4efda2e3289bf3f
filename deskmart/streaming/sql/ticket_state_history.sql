-- Each ticket's runs of versions in one state, with their periods.
WITH versions AS (
    SELECT DISTINCT ticket_id, updated_at, update_id,
           {requester_email: lower(trim(requester_email, ' ')), status: lower(trim(status, ' ')),
            priority: lower(trim(priority, ' ')),
            partner_label_raw: nullif(lower(trim(partner_label, ' ')), '')} AS state
    FROM (FROM tickets UNION ALL BY NAME FROM ticket_updates)
), starts AS (
    FROM versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY ticket_id ORDER BY updated_at NULLS FIRST, update_id)
)
SELECT ticket_id, (row_number() OVER in_order)::INT AS period_number,
       state.requester_email, state.status, state.priority, state.partner_label_raw,
       updated_at AS valid_from, lead(updated_at) OVER in_order AS valid_to,
       lead(ticket_id) OVER in_order IS NULL AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY ticket_id ORDER BY updated_at NULLS FIRST, update_id)
