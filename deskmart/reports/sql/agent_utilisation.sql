-- Each agent's finished weeks: the hours on the rota, and those logged, counted minute by minute.
WITH logged AS (
    SELECT agent_id, date_trunc('minute', started_at) + to_minutes(unnest(range(minutes))) AS moment
    FROM (SELECT DISTINCT * FROM time_entries)
    WHERE minutes BETWEEN 1 AND 480 AND agent_id IS NOT NULL AND started_at IS NOT NULL
), worked AS (
    SELECT agent_id, date_trunc('week', moment)::DATE AS week_start,
           count(*) / 60 AS logged, count(DISTINCT moment) / 60 AS busy
    FROM logged GROUP BY 1, 2
), rostered AS (
    SELECT agent_id, date_trunc('week', week_start)::DATE AS week_start, max(rota_id) AS last_id,
           last(CASE WHEN isfinite(ticket_hours) AND ticket_hours BETWEEN 0 AND 168 THEN ticket_hours END
                ORDER BY rota_id) AS rota_hours
    FROM agent_rota GROUP BY 1, 2
)
SELECT agent_id, week_start, rota_hours, last_id IS NOT NULL AS is_on_rota,
       coalesce(logged, 0) AS logged_hours, coalesce(busy, 0) AS busy_hours,
       busy_hours / nullif(rota_hours, 0) AS utilisation
FROM rostered FULL JOIN worked USING (agent_id, week_start)
WHERE week_start + 7 <= DATE '2026-01-01'
