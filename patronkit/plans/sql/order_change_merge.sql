SELECT * FROM updated_orders
