-- Every investing entity, cleaned.
SELECT * REPLACE (
    trim(entity_name, ' ') AS entity_name,
    lower(trim(entity_type, ' ')) AS entity_type,
    lower(trim(kyc_status, ' ')) AS kyc_status)
FROM entities
