-- Each ticket's times to the second.
WITH seconds AS (
    SELECT DISTINCT ticket_id, round(created_serial)::BIGINT AS staged_day,
           round(created_serial * 86400::DECIMAL(5, 0))::BIGINT AS created,
           round(resolved_serial * 86400::DECIMAL(5, 0))::BIGINT AS resolved
    FROM $ticket_serials
)
SELECT ticket_id,
       TIMESTAMP '1899-12-30' + to_microseconds(created * 1000000) AS created_ts,
       TIMESTAMP '1899-12-30' + to_microseconds(resolved * 1000000) AS resolved_ts,
       resolved - created AS elapsed_seconds,
       resolved // 3600 - created // 3600 AS resolution_time_hours,
       (created // 3600 % 24)::INT AS ticket_hour_of_day,
       staged_day > created // 86400 AS day_shifted
FROM seconds
