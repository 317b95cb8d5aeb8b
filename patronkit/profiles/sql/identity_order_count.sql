SELECT profile_key, count(*) AS num_orders FROM buyer_orders GROUP BY profile_key
