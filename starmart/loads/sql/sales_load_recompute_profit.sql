WITH taken AS (
    SELECT *
    FROM ${checked_sales}
    WHERE matched AND reason IS NULL AND order_date BETWEEN DATE '2024-01-01' AND DATE '2025-05-31'
), latest AS (
    SELECT * FROM taken QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY transaction_match)
)
SELECT m.* REPLACE (if(l.ingest_seq IS NULL, m.cost_amount, l.cost_amount)::DECIMAL(12, 2) AS cost_amount,
                    if(l.ingest_seq IS NULL, m.profit_amount, l.profit_amount)::DECIMAL(12, 2) AS profit_amount)
FROM ${merged_sales} m
LEFT JOIN latest l ON l.transaction_match = match_key(m.transaction_id)
