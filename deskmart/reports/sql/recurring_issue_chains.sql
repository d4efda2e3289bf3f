-- Each dated investor ticket with everything it reaches through shared tags within 14 days.
WITH RECURSIVE dated AS MATERIALIZED (
    SELECT ticket_id, investor_id, created_at::DATE AS day
    FROM $fct_tickets WHERE investor_id IS NOT NULL AND created_at IS NOT NULL
), mentions AS MATERIALIZED (
    FROM dated JOIN $external_ticket_tags USING (ticket_id)
), links AS MATERIALIZED (
    SELECT DISTINCT a.ticket_id AS here, b.ticket_id AS there, b.day
    FROM mentions a JOIN mentions b USING (investor_id, tag) WHERE abs(a.day - b.day) <= 14
), reach AS (
    SELECT *, ticket_id AS reached FROM dated
    UNION
    SELECT ticket_id, investor_id, links.day, there FROM reach JOIN links ON here = reached
)
SELECT ticket_id, investor_id, min(reached) AS issue_id, count(*) AS issue_tickets,
       (max(day) - min(day))::INT AS issue_days
FROM reach GROUP BY ALL
