-- Each ticket's steps from version to version.
WITH steps AS (
    SELECT *, lead(state) OVER history AS next_state, lead(updated_at) OVER history AS next_at
    FROM (SELECT DISTINCT ticket_id, update_id, updated_at, lower(trim(status, ' ')) AS state FROM ticket_updates)
    WINDOW history AS (PARTITION BY ticket_id ORDER BY updated_at, update_id)
)
SELECT ticket_id, count(*) AS version_count,
       count(next_at) FILTER (state IS DISTINCT FROM next_state) AS status_changes,
       count(*) FILTER (state IN ('resolved', 'closed') AND next_state IN ('open', 'pending')) AS reopenings,
       coalesce(sum(epoch_us(next_at) - epoch_us(updated_at)) FILTER (state = 'pending') // 1000000, 0)::BIGINT
           AS pending_seconds,
       max(state) FILTER (next_at IS NULL) AS last_status, max(updated_at) AS last_updated_at
FROM steps GROUP BY ticket_id
