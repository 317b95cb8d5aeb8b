SELECT id, bucket FROM keyed_orders
