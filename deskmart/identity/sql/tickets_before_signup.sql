-- Investors with tickets from before their sign-up.
SELECT investor_id, i.created_at::DATE AS signup_date,
       count(*) FILTER (f.created_at < i.created_at) AS early_tickets,
       min(f.created_at)::DATE AS first_ticket_date, (signup_date - first_ticket_date)::INT AS days_ahead,
       count(*) AS total_tickets
FROM $stg_investors i JOIN $fct_tickets f USING (investor_id)
GROUP BY 1, 2 HAVING early_tickets > 0
