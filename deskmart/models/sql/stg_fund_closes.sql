-- Every fund close, cleaned.
SELECT * EXCLUDE (total_committed_aum) REPLACE (
           trim(fund_name, ' ') AS fund_name,
           lower(trim(close_status, ' ')) AS close_status,
           CASE WHEN regexp_full_match(scheduled_close_date, ' *[0-9]+(\.[0-9]+)? *')
                 AND try_cast(scheduled_close_date AS DECIMAL(30, 20)) BETWEEN 61 AND 2958465
                THEN DATE '1899-12-30' + round(try_cast(scheduled_close_date AS DECIMAL(30, 20)))::INT
           END AS scheduled_close_date),
       total_committed_aum AS total_committed_aum_gbp
FROM fund_closes
