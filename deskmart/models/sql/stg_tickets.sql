-- Every raw ticket row, cleaned.
SELECT ticket_id,
       lower(trim(t.requester_email, ' ')) AS requester_email,
       trim(requester_name, ' ') AS requester_name,
       trim(subject, ' ') AS subject,
       lower(trim(t.status, ' ')) AS status,
       lower(trim(priority, ' ')) AS priority,
       (DATE '1899-12-30' + round(created_serial)::INT)::TIMESTAMP AS created_at,
       (DATE '1899-12-30' + round(resolved_serial)::INT)::TIMESTAMP AS resolved_at,
       trim(tags, ' ') AS tags,
       nullif(lower(trim(partner_label, ' ')), '') AS partner_label_raw,
       24 * (round(resolved_serial) - round(created_serial))::BIGINT AS resolution_time_hours,
       lower(trim(t.status, ' ')) IN ('resolved', 'closed') IS TRUE AS is_resolved,
       regexp_matches(lower(t.requester_email), '@corp(-uk)?\.example *\z') IS TRUE AS is_internal
FROM $ticket_serials t
