-- Where the label lookup disagrees with the partners or the tickets.
WITH entries AS (
    SELECT partner_id, partner_label_normalised AS label, canonical_partner_name,
           (SELECT count(DISTINCT ticket_id) FROM $stg_tickets
            WHERE partner_label_raw = partner_label_normalised) AS ticket_count
    FROM partner_label_map
)
SELECT 'unknown_partner' AS problem, partner_id, label, ticket_count FROM entries ANTI JOIN partners USING (partner_id)
UNION ALL
SELECT 'name_differs', partner_id, label, ticket_count FROM entries JOIN $stg_partners USING (partner_id)
WHERE partner_name IS DISTINCT FROM canonical_partner_name
UNION ALL
SELECT 'not_normalised', partner_id, label, ticket_count FROM entries WHERE label <> lower(trim(label, ' '))
UNION ALL
SELECT 'unused', partner_id, label, ticket_count FROM entries WHERE ticket_count = 0
UNION ALL
SELECT 'no_label', partner_id, NULL, 0 FROM partners ANTI JOIN entries USING (partner_id)
