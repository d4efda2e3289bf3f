-- Tickets per month of sign-up and months since.
WITH members AS (
    SELECT investor_id, date_trunc('month', created_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM $stg_investors WHERE created_at IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, ticket_month::DATE)::INT AS month_offset, cohort_size,
       count(DISTINCT investor_id) AS active_investors, count(*) AS ticket_count,
       active_investors / cohort_size AS contact_rate
FROM members JOIN $fct_tickets USING (investor_id)
WHERE created_at IS NOT NULL
GROUP BY 1, 2, 3
