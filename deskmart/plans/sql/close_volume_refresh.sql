-- The close-pressure mart rebuilt from the newest versions for 2026-02-12, against that of the full export.
WITH newest AS (
    FROM $tickets_upsert
), fresh AS (
    FROM (WITH tickets AS (FROM newest) FROM $fct_ticket_volume_by_close)
)
SELECT * REPLACE ((scheduled_close_date - DATE '2026-02-12')::INT AS days_until_close),
       close_id IN (SELECT close_id FROM (FROM fresh EXCEPT FROM $fct_ticket_volume_by_close)) AS counts_changed
FROM fresh
