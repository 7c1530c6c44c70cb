WITH chains AS MATERIALIZED ${management_chains}
SELECT top.id, top.above AS root_id, count(*) FILTER (below.distance = 1) AS direct_reports,
       count(*) - 1 AS total_reports, max(below.distance) AS levels_below
FROM chains top
JOIN chains below ON below.above = top.id
WHERE top.next_up IS NULL
GROUP BY ALL
