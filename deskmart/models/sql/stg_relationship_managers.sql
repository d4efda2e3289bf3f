-- Every relationship manager, cleaned.
SELECT rm_id, partner_id, trim(name, ' ') AS rm_name, lower(trim(email, ' ')) AS email
FROM relationship_managers
