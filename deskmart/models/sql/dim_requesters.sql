-- Each address that raised a ticket, with its owner on the platform and that owner's partner.
WITH senders AS (
    SELECT DISTINCT ON (requester_email) requester_email, requester_name, is_internal
    FROM $stg_tickets
    ORDER BY requester_email, created_at DESC NULLS FIRST, ticket_id DESC
), accounts AS (
    SELECT email, 'investor' AS role, investor_id, full_name AS investor_name, entity_id, entity_type,
           kyc_status, relationship_manager_id, partner_id
    FROM $stg_investors LEFT JOIN $stg_entities USING (entity_id)
    UNION ALL BY NAME
    SELECT *, 'relationship_manager' AS role FROM $stg_relationship_managers
), owners AS (
    SELECT DISTINCT ON (email) * FROM accounts ORDER BY email, role, investor_id, rm_id
)
SELECT requester_email, requester_name,
       coalesce(role, CASE
           WHEN is_internal THEN 'internal'
           WHEN regexp_matches(requester_email, '@(mailbox|postal|inbox|letters|webmail)\.example\z')
               THEN 'unknown_personal'
           ELSE 'unknown_business' END) AS requester_type,
       investor_id, investor_name, entity_id, entity_type, kyc_status, relationship_manager_id, rm_id, rm_name,
       partner_id, partner_name, partner_type
FROM senders
LEFT JOIN owners ON email = requester_email
LEFT JOIN $stg_partners USING (partner_id)
