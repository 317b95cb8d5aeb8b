SELECT customer_id, guest_id, count(DISTINCT id) AS num_orders FROM order_slugs GROUP BY ALL
