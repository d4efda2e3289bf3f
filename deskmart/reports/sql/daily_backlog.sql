-- Each partner's open tickets at the end of every day through 2026-01-01.
WITH lives AS (
    SELECT partner_id, created_at::DATE AS opens,
           CASE WHEN is_resolved THEN greatest(created_at, coalesce(resolved_at, created_at))::DATE END AS ends
    FROM $fct_tickets WHERE created_at IS NOT NULL
), days AS (
    SELECT partner_id, unnest(generate_series(min(opens), DATE '2026-01-01', INTERVAL 1 DAY))::DATE AS day
    FROM lives GROUP BY partner_id
)
SELECT d.partner_id, day AS backlog_date, count(*) FILTER (opens = day) AS opened,
       count(*) FILTER (ends = day) AS ended, count(*) FILTER (ends IS NULL OR ends > day) AS backlog
FROM days d JOIN lives t ON t.partner_id IS NOT DISTINCT FROM d.partner_id AND opens <= day
GROUP BY d.partner_id, day
