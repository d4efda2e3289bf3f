-- External tickets with a time of day, per hour of the week.
WITH timed AS (
    SELECT ticket_id, priority, dayofweek(created_ts) * 24 + hour(created_ts) AS slot
    FROM $external_tickets JOIN $ticket_clock_times USING (ticket_id) WHERE created_ts::TIME <> '00:00:00'
)
SELECT (slot // 24)::INT AS day_of_week, (slot % 24)::INT AS hour_of_day, count(ticket_id) AS ticket_count,
       count(*) FILTER (priority IN ('high', 'urgent')) AS high_priority_tickets,
       ticket_count / nullif(sum(ticket_count) OVER (), 0) AS ticket_share
FROM range(168) week(slot) LEFT JOIN timed USING (slot)
GROUP BY slot
