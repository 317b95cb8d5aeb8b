SELECT check_name, result[1] AS rows_checked, result[2] AS rows_failed
FROM (
    SELECT * FROM (
        SELECT
            [count(*), count(*) FILTER (profile_key IS NULL)] AS customer_without_ids,
            [count(*), count(*) FILTER (id <> 0 AND seq < last_seq)] AS customer_id_repeated,
            [count(*), count(tpps) - count(logins)] AS tpps_not_object
        FROM (SELECT *, max(seq) OVER (PARTITION BY id) AS last_seq FROM customer_rows)
    ), (
        SELECT
            [count(*), count(*) FILTER (coalesce(customer_id, 0) = 0 AND coalesce(guest_id, 0) = 0)]
                AS order_without_buyer,
            [count(*), count(*) FILTER (
                customer_id <> 0 AND (customer_id IN (SELECT id FROM shop_customers)) IS NOT TRUE
            )] AS unknown_customer,
            [count(*), count(*) FILTER (
                guest_id <> 0 AND (guest_id IN (SELECT guest_id FROM shop_customers)) IS NOT TRUE
            )] AS unknown_guest,
            [count(*), count(*) FILTER ((promoter_id IN (SELECT id FROM promoters)) IS NOT TRUE)]
                AS order_without_promoter,
            [count(*), count(*) FILTER ((id IN (SELECT id FROM order_details)) IS NOT TRUE)]
                AS order_without_detail,
            [count(*), count(*) - count(payment)] AS null_payment
        FROM shop_orders
    ), (
        SELECT
            [count(*), count(*) FILTER ((id IN (SELECT id FROM shop_orders)) IS NOT TRUE)]
                AS detail_without_order,
            [count(*), count(*) FILTER (
                (project_id IN (SELECT project_id FROM project_categories)) IS NOT TRUE
            )] AS detail_without_link
        FROM order_details
    ), (
        SELECT [count(*), count(*) FILTER (
            (category_id IN (SELECT id FROM categories)) IS NOT TRUE
        )] AS link_without_category
        FROM project_categories
    ), (
        SELECT [count(*), count(*) - count(username)] AS null_username FROM promoters
    )
) UNPIVOT (result FOR check_name IN (COLUMNS(*)))
