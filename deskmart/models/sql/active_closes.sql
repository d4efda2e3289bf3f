-- The staged closes that have a status and are not cancelled.
SELECT * FROM $stg_fund_closes WHERE close_status <> 'cancelled'
