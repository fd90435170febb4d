WITH starter AS MATERIALIZED (FROM ports ORDER BY port_code LIMIT 5),
before AS MATERIALIZED (
    WITH ports AS (FROM starter) FROM port_call_facts OVER REPORTS near_port_reports
), boxed AS (
    SELECT box.port_code,
           was_landed: EXISTS (
               FROM load_port_seed old SEMI JOIN starter USING (port_code)
               WHERE report.lat BETWEEN old.min_lat AND old.max_lat
                 AND report.lon BETWEEN old.min_lon AND old.max_lon)
    FROM located_reports report
    JOIN load_port_seed box
        ON report.lat BETWEEN box.min_lat AND box.max_lat AND report.lon BETWEEN box.min_lon AND box.max_lon
), compared AS (
    SELECT port_code: coalesce(before.port_code, after.port_code),
           was: before.mmsi NOTNULL, remains: after.mmsi NOTNULL, differs: before IS DISTINCT FROM after
    FROM before FULL JOIN feed_to_call_facts after ON before.port_call_id = after.port_call_id
)
SELECT port_code,
       is_new: port_code NOT IN (SELECT port_code FROM starter),
       reports_before: (SELECT count(*) FROM boxed WHERE port_code = port.port_code AND was_landed),
       reports_after: (SELECT count(*) FROM boxed WHERE port_code = port.port_code),
       calls_before: (SELECT count(*) FROM compared WHERE port_code = port.port_code AND was),
       calls_after: (SELECT count(*) FROM compared WHERE port_code = port.port_code AND remains),
       calls_inserted: (SELECT count(*) FROM compared WHERE port_code = port.port_code AND NOT was),
       calls_updated: (SELECT count(*) FROM compared WHERE port_code = port.port_code AND was AND remains AND differs),
       calls_deleted: (SELECT count(*) FROM compared WHERE port_code = port.port_code AND NOT remains)
FROM ports port
