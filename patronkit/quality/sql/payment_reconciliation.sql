SELECT
    CASE
        WHEN c.seq IS NULL THEN 'orphan'
        WHEN p.id IS NULL THEN 'no_promoter'
        WHEN t.total_payment IS NULL THEN 'null_total'
        ELSE 'reported'
    END AS fate,
    count(*) AS num_orders,
    coalesce(sum(payment), 0)::DECIMAL(28, 2) AS exact_amount,
    coalesce(sum(whole_payment), 0)::BIGINT AS whole_amount
FROM keyed_orders o
LEFT JOIN profiles c USING (profile_key)
LEFT JOIN buyer_totals t USING (profile_key)
LEFT JOIN promoters p ON p.id = o.promoter_id
WHERE payable
GROUP BY fate
