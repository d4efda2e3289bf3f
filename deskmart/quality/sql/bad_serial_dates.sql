-- Filled serials that cannot be read.
WITH cells(source_table, column_name, row_id, raw_value) AS (
          SELECT 'tickets', 'created_at', ticket_id::VARCHAR, created_at FROM tickets
    UNION SELECT 'tickets', 'resolved_at', ticket_id::VARCHAR, resolved_at FROM tickets
    UNION SELECT 'investors', 'created_at', investor_id, created_at FROM investors
    UNION SELECT 'fund_closes', 'scheduled_close_date', close_id, scheduled_close_date FROM fund_closes
)
SELECT *, CASE WHEN NOT regexp_full_match(raw_value, ' *[0-9]+(\.[0-9]+)? *') THEN 'not_a_serial'
               WHEN try_cast(raw_value AS DOUBLE) NOT BETWEEN 61 AND 2958465 THEN 'out_of_range' END AS problem
FROM cells
WHERE trim(raw_value, ' ') <> '' AND problem IS NOT NULL
