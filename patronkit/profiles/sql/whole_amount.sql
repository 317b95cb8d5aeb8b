SELECT id, payment, trunc(payment)::BIGINT AS whole_amount FROM shop_orders
