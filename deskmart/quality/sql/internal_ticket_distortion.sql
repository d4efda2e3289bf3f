-- Monthly volume and resolution time with and without staff tests.
SELECT date_trunc('month', created_at)::DATE AS ticket_month, count(*) AS all_tickets,
       count(*) FILTER (is_internal) AS internal_tickets,
       count(DISTINCT requester_email) FILTER (is_internal) AS internal_senders,
       internal_tickets / all_tickets AS internal_share,
       avg(resolution_time_hours) FILTER (is_resolved) AS avg_hours_all,
       avg(resolution_time_hours) FILTER (is_resolved AND NOT is_internal) AS avg_hours_external
FROM (SELECT DISTINCT * FROM $stg_tickets)
GROUP BY ticket_month
