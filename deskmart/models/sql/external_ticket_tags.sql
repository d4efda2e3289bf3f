-- Each external ticket once per distinct tag.
SELECT DISTINCT ticket_id, created_at, lower(trim(piece, ' ')) AS tag
FROM (SELECT *, unnest(string_split(tags, ',')) AS piece FROM $external_tickets)
WHERE tag <> ''
