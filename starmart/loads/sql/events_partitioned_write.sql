SELECT year_month,
       CASE WHEN year_month >= 202404 THEN 'p_current' ELSE 'p' || greatest(year_month, 202401) END AS range_name,
       count(*) AS event_count, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM (SELECT *, strftime(utc(event_timestamp), '%Y%m')::INTEGER AS year_month FROM ${distinct_events})
GROUP BY ALL
