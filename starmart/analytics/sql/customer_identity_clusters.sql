WITH RECURSIVE contacts AS MATERIALIZED (
    SELECT *
    FROM (SELECT customer_id, 'email' AS kind, match_key(email) AS contact FROM dim_customer
          UNION
          SELECT customer_id, 'phone', match_key(phone) FROM dim_customer)
    WHERE contact != ''
    QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20
), reached (customer_id, other) AS (
    SELECT customer_id, customer_id FROM dim_customer
    UNION
    SELECT r.customer_id, theirs.customer_id
    FROM reached r
    JOIN contacts own ON own.customer_id = r.other
    JOIN contacts theirs USING (kind, contact)
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
