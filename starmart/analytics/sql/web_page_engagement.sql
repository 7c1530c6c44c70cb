SELECT regexp_extract(page_url, '^[^?#]*') AS page, count(*) AS views, count(DISTINCT session_id) AS sessions,
       avg(duration_seconds) FILTER (duration_seconds >= 0) AS avg_seconds,
       avg(scroll_depth_percent) FILTER (scroll_depth_percent BETWEEN 0 AND 100) AS avg_scroll
FROM ${distinct_events}
WHERE event_type = 'page_view' AND page_url IS NOT NULL
GROUP BY ALL
