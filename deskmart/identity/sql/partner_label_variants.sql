-- Each folded label with its tickets, spellings and partner.
WITH typed AS (
    SELECT partner_label, nullif(lower(trim(partner_label, ' ')), '') AS partner_label_raw,
           count(DISTINCT ticket_id) AS n
    FROM tickets GROUP BY ALL
)
SELECT partner_label_raw, sum(n)::BIGINT AS ticket_count, count(partner_label) AS spellings,
       any_value(partner_label ORDER BY n DESC, partner_label) AS commonest_spelling, partner_id
FROM typed LEFT JOIN partner_label_map ON partner_label_normalised = partner_label_raw
GROUP BY ALL
