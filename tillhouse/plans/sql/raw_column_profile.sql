-- Nulls, distinct values, skew and length of the raw columns.
WITH cells AS (
    SELECT 'raw_customers' AS source_table, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_user_activity', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_user_activity)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))),
counts AS (SELECT source_table, column_name, cell, count(*) AS n FROM cells GROUP BY ALL),
declared AS (
    SELECT table_name AS source_table, column_name, data_type FROM information_schema.columns
    WHERE table_name IN ('raw_customers', 'raw_products', 'raw_orders', 'raw_order_items', 'raw_user_activity'))
SELECT source_table, column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_value_rows,
    (max(length(cell)) FILTER (data_type = 'VARCHAR'))::INTEGER AS max_length
FROM declared LEFT JOIN counts USING (source_table, column_name)
GROUP BY source_table, column_name
