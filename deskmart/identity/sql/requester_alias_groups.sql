-- External addresses grouped by chains of shared mailboxes and single edits.
WITH RECURSIVE senders AS (
    SELECT DISTINCT requester_email AS address, regexp_extract(requester_email, '^[^+@]*') AS mailbox
    FROM $external_tickets WHERE requester_email LIKE '%@%'
), close_in_bytes AS MATERIALIZED (
    SELECT x.address AS a, y.address AS b
    FROM senders x JOIN senders y ON abs(length(x.address) - length(y.address)) <= 1
    WHERE levenshtein(a, b) BETWEEN 1 AND 4
), links AS MATERIALIZED (
    FROM close_in_bytes
    WHERE list_bool_or([
        left(a, i - 1) = left(b, i - 1) AND (a[i + 1:] IN (b[i:], b[i + 1:]) OR a[i:] = b[i + 1:])
        FOR i IN range(1, length(a) + 2)])
    UNION
    SELECT x.address, y.address FROM senders x JOIN senders y USING (mailbox) WHERE mailbox <> ''
), reach(address, reached) AS (
    SELECT address, address FROM senders
    UNION
    SELECT address, b FROM reach JOIN links ON a = reached
)
SELECT address AS requester_email, min(reached) AS group_email, count(*) AS group_size,
       count(*) FILTER (reached IN (SELECT email FROM $stg_investors)) AS investor_addresses
FROM reach GROUP BY address
