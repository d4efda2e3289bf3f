-- The role, id and staged address of every investor and manager.
SELECT 'investor' AS platform_role, investor_id AS platform_id, email AS platform_email FROM $stg_investors
UNION ALL
SELECT 'relationship_manager', rm_id, email FROM $stg_relationship_managers
