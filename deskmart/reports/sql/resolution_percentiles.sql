-- Nearest-rank percentiles, read off each group's sorted list.
SELECT partner_id, priority, n AS ticket_count, hours[(50 * n + 99) // 100] AS p50_hours,
       hours[(90 * n + 99) // 100] AS p90_hours, hours[(99 * n + 99) // 100] AS p99_hours, hours[n] AS max_hours
FROM (SELECT partner_id, priority, count(*) AS n, list_sort(list(resolution_time_hours)) AS hours
      FROM $fct_tickets WHERE is_resolved AND resolution_time_hours >= 0 GROUP BY ALL)
