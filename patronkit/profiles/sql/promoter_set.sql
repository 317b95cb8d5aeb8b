SELECT profile_key, promoter_names AS promoters FROM buyer_totals
