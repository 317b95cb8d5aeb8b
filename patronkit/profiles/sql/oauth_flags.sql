SELECT seq, is_oauth_wechat, is_oauth_qq FROM customer_rows
