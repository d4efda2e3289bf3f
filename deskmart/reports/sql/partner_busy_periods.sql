-- Each partner's unbroken stretches of run-up days.
WITH covered AS (
    SELECT DISTINCT partner_id, scheduled_close_date - unnest(range(1, 31))::INT AS day
    FROM $active_closes WHERE partner_id IS NOT NULL AND scheduled_close_date IS NOT NULL
), periods AS (
    SELECT partner_id, min(day) AS first_day, max(day) AS last_day
    FROM (SELECT *, day - row_number() OVER (PARTITION BY partner_id ORDER BY day)::INT AS stretch FROM covered)
    GROUP BY partner_id, stretch
)
SELECT p.*, count(*) AS close_count, coalesce(sum(total_committed_aum_gbp), 0)::BIGINT AS aum_gbp,
       (SELECT count(*) FROM $fct_tickets t
        WHERE t.partner_id = p.partner_id AND created_at BETWEEN first_day AND last_day) AS ticket_count
FROM periods p
JOIN $active_closes c ON c.partner_id = p.partner_id AND scheduled_close_date - 1 BETWEEN first_day AND last_day
GROUP BY p.partner_id, first_day, last_day
