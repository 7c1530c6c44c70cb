-- Without last_user, which depends on who runs the session.
SELECT customer_id AS record_id, count(*) AS inserts, count(*) FILTER (is_current) AS updates,
       'bulk_loader' AS first_user,
       if(updates > 0, 'UPDATE', 'INSERT') AS last_operation,
       if(updates > 0, TIMESTAMPTZ '2025-05-31 23:00:00+00', TIMESTAMPTZ '2025-05-31 22:00:00+00') AS last_logged_at,
       updates > 0 AS by_session_user
FROM dim_customer
GROUP BY customer_id
