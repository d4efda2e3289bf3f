-- The upcoming closes that are due, or in their run-up, on each day from 2026-01-01.
WITH upcoming AS (
    FROM $stg_fund_closes WHERE close_status = 'upcoming' AND scheduled_close_date >= DATE '2026-01-01'
), days AS (
    SELECT unnest(generate_series(DATE '2026-01-01', max(scheduled_close_date), INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM upcoming
), ahead AS (
    SELECT *, scheduled_close_date - calendar_date BETWEEN 1 AND 30 AS in_runup
    FROM days JOIN upcoming ON scheduled_close_date >= calendar_date
)
SELECT calendar_date, count(*) FILTER (scheduled_close_date = calendar_date) AS closes_today,
       count(*) FILTER (in_runup) AS closes_in_runup,
       count(DISTINCT partner_id) FILTER (in_runup) AS partners_in_runup,
       coalesce(sum(total_committed_aum_gbp) FILTER (in_runup), 0)::BIGINT AS aum_in_runup_gbp
FROM ahead GROUP BY calendar_date
