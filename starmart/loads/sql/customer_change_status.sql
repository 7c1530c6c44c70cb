SELECT ingest_seq, customer_id,
       CASE WHEN ingest_seq IN (SELECT ingest_seq FROM ${effective_changes}) THEN 'Customer updated with SCD Type 2'
            WHEN ingest_seq IN (SELECT ingest_seq FROM ${storable_changes}) THEN 'No changes detected'
            ELSE 'Skipped'
       END AS status
FROM stg_customer_changes
