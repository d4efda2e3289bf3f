-- Nulls, blanks, distinct values and the longest value of every raw column.
-- Each table gets one uncounted row, so that the columns of an empty table are listed too.
WITH cells AS (
    SELECT 'tickets' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR, true AS is_row FROM tickets UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    UNION ALL
    SELECT 'investors' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR, true AS is_row FROM investors UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    UNION ALL
    SELECT 'entities' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR, true AS is_row FROM entities UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    UNION ALL
    SELECT 'relationship_managers' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR, true AS is_row FROM relationship_managers UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    UNION ALL
    SELECT 'partners' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR, true AS is_row FROM partners UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    UNION ALL
    SELECT 'fund_closes' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR, true AS is_row FROM fund_closes UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
)
SELECT source_table, column_name, count(*) FILTER (is_row) AS row_count, row_count - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count, count(DISTINCT cell) AS distinct_count,
       count(DISTINCT lower(trim(cell, ' '))) AS folded_distinct_count, max(length(cell))::INT AS max_length
FROM cells GROUP BY source_table, column_name
