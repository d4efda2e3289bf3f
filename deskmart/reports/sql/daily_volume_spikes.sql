-- Days more than three standard deviations above the partner's previous 28.
WITH counts AS (
    SELECT partner_id, created_at::DATE AS ticket_date, count(*) AS ticket_count
    FROM $fct_tickets WHERE partner_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
), baselines AS (
    SELECT c.* EXCLUDE (back), avg(coalesce(b.ticket_count, 0)) AS baseline_mean,
           stddev_pop(coalesce(b.ticket_count, 0)) AS baseline_sd
    FROM (SELECT *, unnest(range(1, 29))::INT AS back FROM counts) c
    LEFT JOIN counts b ON b.partner_id = c.partner_id AND b.ticket_date = c.ticket_date - back
    GROUP BY ALL
)
SELECT *, EXISTS (FROM $active_closes c WHERE c.partner_id = baselines.partner_id
                  AND scheduled_close_date - ticket_date BETWEEN 1 AND 30) AS before_close
FROM baselines
WHERE ticket_count >= 3 AND ticket_count > round(baseline_mean + 3 * baseline_sd, 9)
