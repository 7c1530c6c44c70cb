SELECT first_value(customer_id) OVER own AS customer_id, name, email, segment, city, state,
       0::DECIMAL(15, 2) AS lifetime_value, true AS is_current, 1 AS version, DATE '2025-05-31' AS effective_date,
       TIMESTAMPTZ '2025-05-31 22:00:00+00' AS created_at,
       if(to_json([name, email, segment, city, state])
              = first_value(to_json([name, email, segment, city, state])) OVER own,
          TIMESTAMPTZ '2025-05-31 22:00:00+00', TIMESTAMPTZ '2025-05-31 23:00:00+00') AS updated_at
FROM ${storable_changes}
WHERE customer_match NOT IN (SELECT match_key(customer_id) FROM dim_customer)
WINDOW own AS (PARTITION BY customer_match ORDER BY turn)
QUALIFY lead(turn) OVER own IS NULL
