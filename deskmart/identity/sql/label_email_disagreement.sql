-- Address-matched tickets with a mapped label, by both partners.
SELECT f.partner_id AS email_partner_id, m.partner_id AS label_partner_id, count(*) AS ticket_count,
       count(DISTINCT requester_email) AS requester_count, f.partner_id = m.partner_id AS agrees,
       count(*) / sum(count(*)) OVER (PARTITION BY m.partner_id) AS share_of_label
FROM $fct_tickets f JOIN partner_label_map m ON partner_label_normalised = partner_label_raw
WHERE partner_resolution_source = 'email_match'
GROUP BY 1, 2
