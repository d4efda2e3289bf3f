-- Addresses of several platform accounts, with the account that wins and the external tickets at stake.
WITH claims AS (
    SELECT email, count(investor_id) AS investor_accounts, count(rm_id) AS manager_accounts,
           CASE WHEN count(investor_id) > 0 THEN 'investor' ELSE 'relationship_manager' END AS owner_role,
           coalesce(min(investor_id), min(rm_id)) AS owner_id
    FROM (FROM $stg_investors UNION ALL BY NAME FROM $stg_relationship_managers)
    WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
)
SELECT email AS platform_email, claims.* EXCLUDE (email), count(ticket_id) AS ticket_count
FROM claims LEFT JOIN $external_tickets ON requester_email = email
GROUP BY ALL
