-- Each partner's weekly tickets from its first week to its last.
WITH f AS (
    FROM $fct_tickets WHERE created_at IS NOT NULL
), weeks AS (
    SELECT partner_id, unnest(generate_series(min(ticket_week), max(ticket_week), INTERVAL 7 DAY)) AS monday
    FROM f GROUP BY partner_id
), counts AS (
    SELECT w.partner_id, monday::DATE AS week_start, count(ticket_id) AS ticket_count,
           count(investor_id) AS investor_tickets, count(rm_id) AS rm_tickets
    FROM weeks w LEFT JOIN f ON f.partner_id IS NOT DISTINCT FROM w.partner_id AND ticket_week = monday
    GROUP BY ALL
)
SELECT *, ticket_count - lag(ticket_count) OVER series AS week_change,
       avg(ticket_count) OVER (series ROWS 3 PRECEDING) AS avg_4_weeks,
       (sum(ticket_count) OVER series)::BIGINT AS running_total
FROM counts
WINDOW series AS (PARTITION BY partner_id ORDER BY week_start)
