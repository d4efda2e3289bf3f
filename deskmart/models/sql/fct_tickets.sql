-- Each external ticket with its requester, and its partner by address or else by label.
WITH attributed AS (
    SELECT t.* EXCLUDE (requester_name, is_internal, tags, partner_label_raw), tags, partner_label_raw,
           requester_type, investor_id, investor_name, rm_id, rm_name, entity_id, entity_type,
           kyc_status AS investor_kyc_status, relationship_manager_id AS investor_rm_id,
           CASE WHEN who.partner_id IS NOT NULL
                    THEN {id: who.partner_id, name: who.partner_name, source: 'email_match'}
                WHEN entry.partner_id IS NOT NULL
                    THEN {id: entry.partner_id, name: canonical_partner_name, source: 'label_fallback'}
           END AS partner
    FROM $external_tickets t
    LEFT JOIN $dim_requesters who USING (requester_email)
    LEFT JOIN partner_label_map entry ON partner_label_normalised = partner_label_raw
)
SELECT attributed.* EXCLUDE (partner),
       partner.id AS partner_id, partner.name AS partner_name, partner_type,
       coalesce(partner.source, 'unresolved') AS partner_resolution_source,
       (created_at::DATE - day(created_at)::INT + 1)::TIMESTAMP AS ticket_month,
       (created_at::DATE - isodow(created_at)::INT + 1)::TIMESTAMP AS ticket_week,
       (isodow(created_at) % 7)::INT AS ticket_day_of_week,
       hour(created_at)::INT AS ticket_hour_of_day
FROM attributed LEFT JOIN $stg_partners p ON p.partner_id = partner.id
