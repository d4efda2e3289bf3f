-- The requester dimension rebuilt from the newest versions, against the one of the full export.
WITH newest AS (FROM $tickets_upsert)
SELECT fresh.*, CASE WHEN earlier.requester_type IS NULL THEN 'new'
                     WHEN fresh.requester_name IS DISTINCT FROM earlier.requester_name THEN 'renamed'
                     ELSE 'same' END AS change_kind
FROM (WITH tickets AS (FROM newest) FROM $dim_requesters) fresh
LEFT JOIN $dim_requesters earlier ON fresh.requester_email IS NOT DISTINCT FROM earlier.requester_email
