-- The tickets in which the incrementally loaded fact differs from the true one.
WITH loaded AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM $fct_tickets_incremental)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (ticket_id))))
), truth AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM $fct_tickets_merge)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (ticket_id))))
)
SELECT ticket_id::BIGINT AS ticket_id, 'stale' AS gap, string_agg(name, ',' ORDER BY name) AS changed_columns
FROM loaded JOIN truth USING (ticket_id, name)
WHERE loaded.cell IS DISTINCT FROM truth.cell
GROUP BY ALL
UNION SELECT ticket_id::BIGINT, 'missing', NULL FROM truth ANTI JOIN loaded USING (ticket_id)
UNION SELECT ticket_id::BIGINT, 'extra', NULL FROM loaded ANTI JOIN truth USING (ticket_id)
