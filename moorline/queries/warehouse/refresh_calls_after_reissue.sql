WITH before AS MATERIALIZED (FROM feed_to_call_facts),
     after AS MATERIALIZED (FROM feed_to_call_facts OVER REPORTS current_reports)
SELECT *, IF(port_call_id IN (SELECT port_call_id FROM before), 'update', 'insert') AS change_type
FROM (FROM after EXCEPT FROM before)
UNION ALL
SELECT *, 'delete' FROM before ANTI JOIN after USING (port_call_id)
