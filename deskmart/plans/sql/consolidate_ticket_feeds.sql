-- What became of every row of the three ticket feeds.
WITH versions AS (
    SELECT *, 'ticket_updates' AS feed, 1 AS precedence FROM ticket_updates
    UNION ALL BY NAME SELECT *, 'tickets' AS feed, 2 AS precedence FROM tickets
    UNION ALL BY NAME SELECT * EXCLUDE (outcome), 'ticket_csv_lines' AS feed, 3 AS precedence
                      FROM $ingest_ticket_csv WHERE outcome = 'loaded'
), copied AS (
    SELECT *, row_number() OVER (PARTITION BY feed, ticket_id, update_id) AS copy_number FROM versions
), ranked AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY ticket_id ORDER BY precedence, updated_at DESC, update_id DESC, copy_number) AS place
    FROM copied
), fact AS MATERIALIZED (
    FROM (WITH tickets AS (FROM ranked WHERE place = 1) FROM $fct_tickets)
), hits AS (
    SELECT ticket_id, count(*) AS hits
    FROM fact JOIN $active_closes USING (partner_id)
    WHERE scheduled_close_date - created_at::DATE BETWEEN 1 AND 30
    GROUP BY ALL
), outcomes AS (
    SELECT feed,
           CASE WHEN copy_number > 1 THEN 'repeat' WHEN place > 1 THEN 'superseded'
                WHEN fact.ticket_id IS NULL THEN 'internal' ELSE 'published' END AS outcome,
           requester_type, partner_id, hits
    FROM ranked
    LEFT JOIN fact ON fact.ticket_id = CASE WHEN place = 1 THEN ranked.ticket_id END
    LEFT JOIN hits ON hits.ticket_id = fact.ticket_id
    UNION ALL BY NAME SELECT 'ticket_csv_lines' AS feed, outcome FROM $ingest_ticket_csv WHERE outcome <> 'loaded'
)
SELECT feed, outcome, requester_type, partner_id, count(*) AS row_count,
       coalesce(sum(hits), 0)::BIGINT AS close_window_hits
FROM outcomes GROUP BY ALL
