-- Unmatched business addresses by domain.
SELECT *, (SELECT count(DISTINCT platform_email) FROM $platform_accounts
           WHERE ends_with(platform_email, '@' || email_domain)) AS known_addresses
FROM (
    SELECT CASE WHEN requester_email LIKE '%@%' THEN string_split(requester_email, '@')[-1] END AS email_domain,
           count(DISTINCT requester_email) AS requester_count, count(*) AS ticket_count,
           count(*) FILTER (partner_resolution_source = 'unresolved') AS unresolved_tickets,
           max(created_at) AS last_ticket_at
    FROM $fct_tickets WHERE requester_type = 'unknown_business' GROUP BY ALL
)
