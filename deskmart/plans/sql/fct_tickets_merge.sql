-- The ticket fact rebuilt from the newest versions.
WITH newest AS (FROM $tickets_upsert)
FROM (WITH tickets AS (FROM newest) FROM $fct_tickets)
