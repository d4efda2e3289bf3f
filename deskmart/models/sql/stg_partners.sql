-- Every partner, cleaned.
SELECT partner_id,
       trim(p.partner_name, ' ') AS partner_name,
       lower(trim(p.partner_name, ' ')) AS partner_name_normalised,
       lower(trim(partner_type, ' ')) AS partner_type
FROM partners p
