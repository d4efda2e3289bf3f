-- Each staged ticket once, without staff tests.
SELECT DISTINCT * FROM $stg_tickets WHERE NOT is_internal
