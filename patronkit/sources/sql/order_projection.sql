SELECT id, customer_id, guest_id, status, promoter_id, payment FROM shop_orders
