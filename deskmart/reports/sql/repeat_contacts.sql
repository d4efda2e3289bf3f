-- Per tag, the investor tickets that follow the previous one within 14 days.
WITH gaps AS (
    SELECT tag, investor_id,
           created_at::DATE - lag(created_at::DATE) OVER (
               PARTITION BY investor_id, tag ORDER BY created_at, ticket_id) AS gap
    FROM $fct_ticket_tags WHERE investor_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT tag, count(*) AS ticket_count, count(*) FILTER (gap <= 14) AS repeat_tickets,
       count(DISTINCT investor_id) FILTER (gap <= 14) AS repeat_investors,
       repeat_tickets / ticket_count AS repeat_rate, avg(gap) FILTER (gap <= 14) AS avg_gap_days
FROM gaps GROUP BY tag
