-- Addresses per requester type.
SELECT requester_type, count(*) AS requester_count, round(100 * count(*) / sum(count(*)) OVER ())::INT AS share_pct
FROM $dim_requesters GROUP BY requester_type
