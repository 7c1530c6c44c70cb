-- Each employee with everyone on their chain of managers, themselves at distance 0. A cycle is walked once.
WITH RECURSIVE walk AS (
    SELECT id, id AS above, manager_id AS next_up, 0 AS distance, [id] AS path FROM employees
    UNION ALL
    SELECT w.id, m.id, m.manager_id, w.distance + 1, list_append(w.path, m.id)
    FROM walk w
    JOIN employees m ON m.id = w.next_up
    WHERE NOT list_contains(w.path, m.id)
)
SELECT * FROM walk
