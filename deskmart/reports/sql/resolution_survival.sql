-- The Kaplan-Meier curve of each priority on 2026-01-01.
WITH lives AS (
    SELECT priority, is_resolved,
           (CASE WHEN is_resolved THEN resolved_at::DATE ELSE DATE '2026-01-01' END - created_at::DATE)::INT AS days
    FROM $external_tickets WHERE created_at <= '2026-01-01' AND days >= 0
), steps AS (
    SELECT s.priority, s.days AS duration_days, count(*) AS at_risk,
           count(*) FILTER (t.days = s.days AND is_resolved) AS resolved_count,
           count(*) FILTER (t.days = s.days AND NOT is_resolved) AS censored_count
    FROM (SELECT DISTINCT priority, days FROM lives) s
    JOIN lives t ON t.priority IS NOT DISTINCT FROM s.priority AND t.days >= s.days
    GROUP BY s.priority, s.days
)
SELECT *, product(1 - resolved_count / at_risk) OVER (PARTITION BY priority ORDER BY duration_days) AS still_open
FROM steps
