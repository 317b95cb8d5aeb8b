SELECT
    seq,
    coalesce(id <> 0, false) AS has_id,
    coalesce(guest_id <> 0, false) AS has_guest_id,
    coalesce(first_name <> '', false) AS has_first_name,
    coalesce(last_name <> '', false) AS has_last_name,
    coalesce(email <> '', false) AS has_email,
    coalesce(mobile <> '', false) AS has_mobile
FROM shop_customers
