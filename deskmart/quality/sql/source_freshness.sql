-- The age of each source's newest row at noon on 2026-02-12.
WITH newest(source_table, newest_at) AS (
    SELECT 'tickets', max(created_at) FROM $stg_tickets WHERE created_at <= '2026-02-12 12:00:00'
    UNION ALL
    SELECT 'investors', max(created_at) FROM $stg_investors WHERE created_at <= '2026-02-12 12:00:00'
    UNION ALL
    SELECT 'ticket_updates', max(exported_at) FROM ticket_updates WHERE exported_at <= '2026-02-12 12:00:00'
)
SELECT *, date_sub('hour', newest_at, TIMESTAMP '2026-02-12 12:00:00') AS age_hours,
       CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 72 THEN 'warn' ELSE 'error' END AS freshness
FROM newest
