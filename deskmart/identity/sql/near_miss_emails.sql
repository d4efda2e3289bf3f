-- Unknown addresses one code point away from a platform address.
-- DuckDB counts edits in bytes, so its distance serves only to narrow the pairs down.
WITH close_in_bytes AS MATERIALIZED (
    SELECT requester_email AS a, platform_role, platform_id, platform_email AS b
    FROM $dim_requesters JOIN $platform_accounts ON abs(length(requester_email) - length(platform_email)) <= 1
    WHERE requester_type LIKE 'unknown%' AND a <> '' AND levenshtein(a, b) BETWEEN 1 AND 4
)
SELECT a AS requester_email, platform_role, platform_id, b AS platform_email
FROM close_in_bytes
WHERE list_bool_or([
    left(a, i - 1) = left(b, i - 1) AND (a[i + 1:] IN (b[i:], b[i + 1:]) OR a[i:] = b[i + 1:])
    FOR i IN range(1, length(a) + 2)])
