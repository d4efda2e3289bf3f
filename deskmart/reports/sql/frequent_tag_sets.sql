-- Tag sets on at least 5 and at least one in 200 tagged tickets, grown one tag at a time.
WITH RECURSIVE mentions AS MATERIALIZED (
    SELECT ticket_id, tag, count(DISTINCT ticket_id) OVER () AS n, count(*) OVER (PARTITION BY tag) AS uses
    FROM $external_ticket_tags
), sets AS (
    SELECT ticket_id, [tag] AS tags, uses / n AS expected, n FROM mentions WHERE uses >= greatest(5, n / 200)
    UNION ALL
    SELECT ticket_id, list_append(tags, tag), expected * uses / m.n, m.n
    FROM sets JOIN mentions m USING (ticket_id)
    WHERE tag > tags[-1]
    QUALIFY count(*) OVER (PARTITION BY tags, tag) >= greatest(5, m.n / 200)
)
SELECT array_to_string(tags, ',') AS tag_set, len(tags)::INT AS set_size, count(*) AS ticket_count,
       count(*) / n AS support, support / min(expected) AS lift
FROM sets GROUP BY tags, n
