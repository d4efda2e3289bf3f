-- Each tag's monthly tickets against the month and the year before.
WITH counts AS (
    SELECT tag, date_trunc('month', created_at)::DATE AS ticket_month, count(*) AS ticket_count
    FROM $external_ticket_tags WHERE created_at IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT date_trunc('month', created_at)::DATE AS ticket_month, count(*) AS n FROM $external_tickets GROUP BY ALL
)
SELECT c.*, c.ticket_count / n AS month_share, coalesce(m.ticket_count, 0) AS previous_month_count,
       coalesce(y.ticket_count, 0) AS previous_year_count, c.ticket_count / m.ticket_count - 1 AS growth
FROM counts c
JOIN totals USING (ticket_month)
LEFT JOIN counts m ON m.tag = c.tag AND m.ticket_month = c.ticket_month - INTERVAL 1 MONTH
LEFT JOIN counts y ON y.tag = c.tag AND y.ticket_month = c.ticket_month - INTERVAL 1 YEAR
