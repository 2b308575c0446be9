SELECT
    session_id,
    CASE
        WHEN o.load IS NULL THEN 'added'
        WHEN n.load IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_type,
    o.start_time AS old_start,
    o.end_time AS old_end,
    o.pageview_count AS old_pageviews,
    n.start_time AS new_start,
    n.end_time AS new_end,
    n.pageview_count AS new_pageviews
FROM (FROM load_sessions WHERE load = 'first') o
FULL JOIN sessions n USING (session_id)
WHERE (old_start, old_end, old_pageviews) IS DISTINCT FROM (new_start, new_end, new_pageviews)
