-- Each manager's own tickets and those of their clients.
WITH f AS (FROM $fct_tickets)
SELECT *, own_tickets / nullif(own_tickets + client_tickets, 0) AS own_share
FROM (
    SELECT rm_id, rm_name, partner_id,
           (SELECT count(*) FROM f WHERE f.rm_id = m.rm_id) AS own_tickets,
           (SELECT count(*) FROM investors WHERE relationship_manager_id = m.rm_id) AS client_count,
           (SELECT count(*) FROM f WHERE investor_rm_id = m.rm_id) AS client_tickets,
           (SELECT count(DISTINCT investor_id) FROM f WHERE investor_rm_id = m.rm_id) AS clients_with_tickets
    FROM $stg_relationship_managers m
)
