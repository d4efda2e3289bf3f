-- Each unmapped label with its nearest lookup entry within two edits.
-- DuckDB counts edits in bytes, so each pair is first spelt with one byte per distinct code point.
WITH unmapped AS (
    SELECT partner_label_raw, count(DISTINCT ticket_id) AS ticket_count
    FROM $stg_tickets ANTI JOIN partner_label_map ON partner_label_normalised = partner_label_raw
    WHERE partner_label_raw IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT *, list_distinct(string_split(partner_label_raw || partner_label_normalised, '')) AS alphabet
    FROM unmapped JOIN partner_label_map ON abs(length(partner_label_raw) - length(partner_label_normalised)) <= 2
), nearest AS (
    SELECT partner_label_raw, partner_label_normalised AS entry, partner_id, levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(partner_label_raw, '')], ''),
        coalesce(array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(entry, '')], ''), '')
    )::INT AS distance
    FROM pairs
    QUALIFY distance <= 2 AND distance = min(distance) OVER (PARTITION BY partner_label_raw)
)
SELECT partner_label_raw, ticket_count, min(entry) AS nearest_label, distance,
       arg_min(n.partner_id, entry) AS partner_id,
       CASE WHEN distance IS NOT NULL THEN count(DISTINCT n.partner_id) > 1 END AS ambiguous
FROM unmapped LEFT JOIN nearest n USING (partner_label_raw)
GROUP BY partner_label_raw, ticket_count, distance
