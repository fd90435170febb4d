WITH yesterday AS (FROM feed_to_call_facts OVER REPORTS reports_before_last_day)
SELECT today.*,
       CASE WHEN yesterday.port_call_id ISNULL THEN 'insert'
            WHEN yesterday IS DISTINCT FROM today THEN 'update'
            ELSE 'unchanged' END AS change_type
FROM feed_to_call_facts today
LEFT JOIN yesterday ON yesterday.port_call_id = today.port_call_id
