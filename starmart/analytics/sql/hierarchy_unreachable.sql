SELECT id,
       CASE WHEN next_up = id THEN 'IN_CYCLE'
            WHEN list_contains(path, next_up) THEN 'BELOW_CYCLE'
            WHEN distance = 0 THEN 'MISSING_MANAGER'
            ELSE 'BELOW_MISSING'
       END AS reason,
       if(list_contains(path, next_up), list_min(path[list_position(path, next_up):]), above) AS cause_id
FROM ${management_chains}
QUALIFY distance = max(distance) OVER (PARTITION BY id) AND next_up IS NOT NULL
