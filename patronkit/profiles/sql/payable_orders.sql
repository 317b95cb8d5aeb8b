SELECT id, status, payment FROM keyed_orders WHERE payable
