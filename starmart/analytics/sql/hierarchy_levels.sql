SELECT id, name, manager_id, distance + 1 AS level
FROM employees
JOIN ${management_chains} USING (id)
WHERE next_up IS NULL
