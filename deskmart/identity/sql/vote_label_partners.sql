-- Each unmapped label with the partner that its address-matched tickets vote for.
WITH unmapped AS (
    FROM $fct_tickets ANTI JOIN partner_label_map ON partner_label_normalised = partner_label_raw
    WHERE partner_label_raw IS NOT NULL
), winners AS (
    SELECT DISTINCT ON (partner_label_raw) *
    FROM (SELECT partner_label_raw, partner_id AS winner, count(*) AS votes
          FROM unmapped WHERE partner_resolution_source = 'email_match' GROUP BY ALL)
    ORDER BY partner_label_raw, votes DESC, winner
)
SELECT partner_label_raw, winner AS partner_id, coalesce(votes, 0) AS top_votes,
       count(*) FILTER (partner_resolution_source = 'email_match') AS total_votes,
       top_votes >= 3 AND top_votes >= 0.8 * total_votes AS proposed,
       count(*) FILTER (partner_resolution_source = 'unresolved') AS unresolved_tickets
FROM unmapped LEFT JOIN winners USING (partner_label_raw)
GROUP BY partner_label_raw, winner, votes
