-- Mean resolution hours by partner name, rounded to tenths in whole-number arithmetic.
SELECT partner_name, sign(total) * ((20 * abs(total) + n) // (2 * n)) / 10 AS avg_resolution_hrs
FROM (SELECT partner_name, sum(resolution_time_hours) AS total, count(resolution_time_hours) AS n
      FROM $fct_tickets WHERE is_resolved GROUP BY ALL)
ORDER BY avg_resolution_hrs DESC NULLS FIRST
