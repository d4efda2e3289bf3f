-- Each ticket's attribution once the newest review of every unknown address has been applied.
WITH verdicts AS (
    SELECT DISTINCT ON (address) lower(trim(requester_email, ' ')) AS address, review_id, platform_role, platform_id
    FROM address_reviews WHERE address <> ''
    ORDER BY address, reviewed_at DESC, review_id DESC
), accounts AS (
    SELECT 'investor' AS platform_role, investor_id AS platform_id, investor_id, full_name AS investor_name, entity_id,
           entity_type, kyc_status AS investor_kyc_status, relationship_manager_id AS investor_rm_id, partner_id
    FROM $stg_investors LEFT JOIN $stg_entities USING (entity_id)
    UNION ALL BY NAME
    SELECT 'relationship_manager' AS platform_role, rm_id AS platform_id, rm_id, rm_name, partner_id
    FROM $stg_relationship_managers
), fact AS MATERIALIZED (
    SELECT ticket_id, requester_email, requester_type, investor_id, investor_name, rm_id, rm_name, entity_id,
           entity_type, investor_kyc_status, investor_rm_id, partner_id, partner_name, partner_type,
           partner_resolution_source
    FROM $fct_tickets
), linked AS (
    SELECT ticket_id, requester_email, platform_role AS requester_type,
           a.* EXCLUDE (platform_role, platform_id, partner_id),
           coalesce(a.partner_id, t.partner_id) AS partner_id,
           if(a.partner_id IS NULL, t.partner_name, p.partner_name) AS partner_name,
           if(a.partner_id IS NULL, t.partner_type, p.partner_type) AS partner_type,
           if(a.partner_id IS NULL, t.partner_resolution_source, 'email_match') AS partner_resolution_source,
           review_id
    FROM fact t
    JOIN verdicts ON address = requester_email
    JOIN accounts a USING (platform_role, platform_id)
    LEFT JOIN $stg_partners p ON p.partner_id = a.partner_id
    WHERE t.requester_type IN ('unknown_personal', 'unknown_business')
)
FROM fact ANTI JOIN linked USING (ticket_id)
UNION ALL BY NAME FROM linked
