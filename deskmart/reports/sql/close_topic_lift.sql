-- Each tag's share of the tickets before a close against its share of the others.
WITH kinds AS (
    SELECT ticket_id, EXISTS (FROM $active_closes c WHERE c.partner_id = t.partner_id
                              AND scheduled_close_date - created_at::DATE BETWEEN 1 AND 30) AS pre_close
    FROM $fct_tickets t WHERE partner_id IS NOT NULL AND created_at IS NOT NULL
), shares AS (
    SELECT tag, count(*) FILTER (pre_close) AS pre_close_tickets, count(*) FILTER (NOT pre_close) AS other_tickets,
           pre_close_tickets / (SELECT nullif(count(*), 0) FROM kinds WHERE pre_close) AS pre_close_share,
           other_tickets / (SELECT nullif(count(*), 0) FROM kinds WHERE NOT pre_close) AS other_share
    FROM kinds JOIN $external_ticket_tags USING (ticket_id)
    GROUP BY tag
)
SELECT *, pre_close_share / nullif(other_share, 0) AS lift FROM shares
