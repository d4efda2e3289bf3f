-- Each CSV line's outcome, and its fields if it is loaded.
WITH cut AS (
    SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS fields FROM ticket_csv_lines
), judged AS (
    SELECT line_id, file_name,
           [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '') FOR f IN fields] AS v,
           CASE WHEN coalesce(line, '') = '' THEN 'empty'
                WHEN line = 'ticket_id,requester_email,requester_name,subject,status,priority,'
                            || 'created_at,resolved_at,tags,partner_label' THEN 'header'
                WHEN len(fields) <> 10 OR array_to_string(fields, ',') <> line THEN 'malformed'
                WHEN regexp_full_match(v[1], '[0-9]{1,18}') IS NOT TRUE THEN 'bad_id'
           END AS fault
    FROM cut
), outcomes AS (
    SELECT *, coalesce(fault, CASE WHEN line_id = min(line_id) OVER (PARTITION BY fault, try_cast(v[1] AS BIGINT))
                                   THEN 'loaded' ELSE 'repeat' END) AS outcome
    FROM judged
)
SELECT line_id, file_name, outcome, kept[1]::BIGINT AS ticket_id, kept[2] AS requester_email,
       kept[3] AS requester_name, kept[4] AS subject, kept[5] AS status, kept[6] AS priority,
       kept[7] AS created_at, kept[8] AS resolved_at, kept[9] AS tags, kept[10] AS partner_label
FROM (SELECT *, CASE WHEN outcome = 'loaded' THEN v END AS kept FROM outcomes)
