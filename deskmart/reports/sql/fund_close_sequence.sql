-- Each fund's dated closes in order.
SELECT close_id, fund_id, (row_number() OVER fund)::INT AS sequence_no, lag(close_id) OVER fund AS previous_close_id,
       (scheduled_close_date - lag(scheduled_close_date) OVER fund)::INT AS gap_days,
       tickets_30d_before_close_same_partner AS window_tickets,
       window_tickets - lag(window_tickets) OVER fund AS ticket_change,
       coalesce(sum(total_committed_aum_gbp) OVER fund, 0)::BIGINT AS cumulative_aum_gbp
FROM $fct_ticket_volume_by_close
WHERE fund_id IS NOT NULL AND scheduled_close_date IS NOT NULL
WINDOW fund AS (PARTITION BY fund_id ORDER BY scheduled_close_date, close_number NULLS LAST, close_id)
