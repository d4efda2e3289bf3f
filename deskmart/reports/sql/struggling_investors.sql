-- Each partner's ten investors with the most tickets in the 90 days before 2026-01-01.
WITH recent AS (
    FROM $fct_tickets
    WHERE investor_id IS NOT NULL AND partner_id IS NOT NULL
      AND DATE '2026-01-01' - created_at::DATE BETWEEN 1 AND 90
), favourites AS (
    SELECT partner_id, investor_id, first(tag ORDER BY n DESC, tag) AS top_tag
    FROM (SELECT partner_id, investor_id, tag, count(*) AS n
          FROM recent JOIN $external_ticket_tags USING (ticket_id) GROUP BY ALL)
    GROUP BY ALL
), counts AS (
    SELECT partner_id, investor_id, investor_name, count(*) AS ticket_count,
           count(*) FILTER (NOT is_resolved) AS open_tickets,
           count(*) FILTER (priority IN ('high', 'urgent')) AS high_priority_tickets
    FROM recent GROUP BY ALL
)
SELECT partner_id,
       row_number() OVER (PARTITION BY partner_id ORDER BY ticket_count DESC, open_tickets DESC, investor_id)::INT
           AS place,
       counts.* EXCLUDE (partner_id), top_tag
FROM counts LEFT JOIN favourites USING (partner_id, investor_id)
QUALIFY place <= 10
