-- What each line does when those named "taken" are applied one by one, month after month.
SELECT month_start, before IS NULL AS inserted, total_amount - coalesce(before.total, 0) AS added_revenue,
       CASE WHEN before IS NULL THEN 1
            WHEN before.quantity = quantity AND before.total = total_amount THEN 0
            ELSE 2
       END AS weight
FROM (
    SELECT *, lag({'quantity': quantity, 'total': total_amount})
                  OVER (PARTITION BY transaction_match ORDER BY month_start NULLS FIRST, ingest_seq) AS before
    FROM (
        SELECT transaction_match, date_trunc('month', order_date)::DATE AS month_start,
               ingest_seq, quantity, total_amount
        FROM taken
        UNION ALL
        SELECT match_key(transaction_id), NULL, NULL, quantity, total_amount FROM fact_sales
    )
)
WHERE month_start IS NOT NULL
