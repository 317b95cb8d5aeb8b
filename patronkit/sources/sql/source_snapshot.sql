SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (
    SELECT 'shop_customers' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM shop_customers
    UNION ALL BY NAME
    SELECT 'shop_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM shop_orders
    UNION ALL BY NAME
    SELECT 'order_details' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM order_details
    UNION ALL BY NAME
    SELECT 'project_categories' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM project_categories
    UNION ALL BY NAME
    SELECT 'categories' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM categories
    UNION ALL BY NAME
    SELECT 'promoters' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM promoters
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
