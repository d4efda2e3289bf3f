-- The logged hours of each close's tickets, each ticket split evenly among the closes that count it.
WITH logged AS (
    SELECT ticket_id, sum(minutes) / 60 AS hours
    FROM (SELECT DISTINCT * FROM time_entries) WHERE minutes BETWEEN 1 AND 480 GROUP BY ALL
), shares AS (
    SELECT close_id, ticket_id, hours / count(*) OVER (PARTITION BY ticket_id) AS share
    FROM $active_closes JOIN $fct_tickets USING (partner_id) LEFT JOIN logged USING (ticket_id)
    WHERE scheduled_close_date - created_at::DATE BETWEEN 1 AND 30
)
SELECT close_id, partner_id, scheduled_close_date,
       count(share) AS timed_tickets, count(ticket_id) - count(share) AS untimed_tickets,
       coalesce(sum(share), 0) AS charged_hours,
       CASE WHEN total_committed_aum_gbp > 0 THEN charged_hours * 1e6 / total_committed_aum_gbp END
           AS hours_per_million_gbp
FROM $active_closes LEFT JOIN shares USING (close_id)
GROUP BY close_id, partner_id, scheduled_close_date, total_committed_aum_gbp
