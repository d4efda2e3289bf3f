-- The five commonest tags of each partner's investors.
WITH counts AS (
    SELECT partner_id, tag, rank() OVER (PARTITION BY partner_id ORDER BY count(*) DESC)::INT AS tag_rank,
           count(*) AS ticket_count, count(DISTINCT investor_id) AS investor_count
    FROM $fct_ticket_tags WHERE requester_type = 'investor' GROUP BY partner_id, tag
)
SELECT *, ticket_count / (SELECT count(*) FROM $fct_tickets f
                          WHERE requester_type = 'investor'
                            AND f.partner_id IS NOT DISTINCT FROM counts.partner_id) AS ticket_share
FROM counts WHERE tag_rank <= 5
