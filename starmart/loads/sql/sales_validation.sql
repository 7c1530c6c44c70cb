SELECT ingest_seq, transaction_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN profit_amount END::DECIMAL(12, 2) AS profit_amount
FROM ${checked_sales}
