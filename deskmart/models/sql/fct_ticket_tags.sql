-- Each ticket's tags, with the ticket's requester and partner.
SELECT ticket_id, tag, f.created_at, requester_type, investor_id, partner_id
FROM $fct_tickets f JOIN $external_ticket_tags USING (ticket_id)
