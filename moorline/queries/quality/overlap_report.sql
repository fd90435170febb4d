WITH names AS (
    SELECT mmsi, string_agg(vessel_name, ' / ' ORDER BY vessel_name) AS names_reported
    FROM (SELECT DISTINCT mmsi, vessel_name FROM clean_positions)
    GROUP BY mmsi
)
SELECT mmsi,
       a_visit_id: one.visit_id, a_port: one.port_code, a_in: one.entered_at,
       a_out: one.exited_at, a_pings: one.position_count,
       b_visit_id: other.visit_id, b_port: other.port_code, b_in: other.entered_at,
       b_out: other.exited_at, b_pings: other.position_count,
       names_reported
FROM visit_overlaps
LEFT JOIN names USING (mmsi)
