SELECT o.id, promoter_id, username FROM shop_orders o JOIN promoters p ON p.id = o.promoter_id
