-- The orders that have a buyer.
SELECT * FROM keyed_orders WHERE profile_key IS NOT NULL
