-- Every investor's support history.
WITH favourites AS (
    SELECT DISTINCT ON (investor_id) investor_id, tag
    FROM (SELECT investor_id, tag, count(*) AS n FROM $fct_ticket_tags GROUP BY ALL)
    ORDER BY investor_id, n DESC, tag
)
SELECT investor_id, full_name AS investor_name, count(ticket_id) AS total_tickets, tag AS most_common_tag,
       avg(resolution_time_hours) FILTER (is_resolved) AS avg_resolution_hours,
       max(f.created_at)::DATE AS last_ticket_date
FROM $stg_investors LEFT JOIN $fct_tickets f USING (investor_id) LEFT JOIN favourites USING (investor_id)
GROUP BY investor_id, full_name, tag
