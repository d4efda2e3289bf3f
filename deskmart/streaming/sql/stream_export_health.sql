-- The rows, versions and faults of each export.
SELECT exported_at, count(*) AS row_count, count(DISTINCT update_id) AS version_count,
       count(DISTINCT update_id) FILTER (exported_at > updated_at + INTERVAL 48 HOUR) AS late_versions,
       count(DISTINCT update_id) FILTER (regexp_matches(requester_email, '[^ ]') IS NOT TRUE)
           AS missing_address_versions,
       count(DISTINCT update_id) FILTER (created_serial IS NULL) AS undated_versions,
       date_sub('hour', lag(exported_at) OVER (ORDER BY exported_at), exported_at) AS hours_since_previous
FROM (WITH tickets AS (FROM ticket_updates) FROM $ticket_serials)
GROUP BY exported_at
