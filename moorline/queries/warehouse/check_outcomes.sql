WITH usable_ports AS (
    FROM ports WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND isfinite(radius_km) AND radius_km > 0
), counted (check_name, table_name, column_name, violations) AS (
    SELECT 'not_null', 'clean_positions', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(['mmsi', 'observed_at', 'lat', 'lon'])) AS '\0'
        FROM clean_positions) ON COLUMNS(*))
    UNION ALL
    SELECT 'not_null', 'port_call_facts', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(
            ['port_call_id', 'port_code', 'vessel_group', 'is_complete'])) AS '\0'
        FROM port_call_facts) ON COLUMNS(*))
    UNION ALL
    SELECT 'not_null', 'vessel_profiles', 'mmsi', count(*) - count(mmsi) FROM vessel_profiles
    UNION ALL
    SELECT 'not_null', 'port_positions', 'port_code', count(*) - count(port_code)
    FROM port_positions
    UNION ALL
    SELECT 'unique', 'vessel_profiles', 'mmsi', count(mmsi)
    FROM (SELECT mmsi FROM vessel_profiles GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'unique', 'port_call_facts', 'port_call_id', count(port_call_id)
    FROM (SELECT port_call_id FROM port_call_facts GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'relationship', 'port_positions', 'port_code', count(port_code)
    FROM port_positions ANTI JOIN ports USING (port_code)
    UNION ALL
    SELECT 'relationship', 'port_call_facts', 'port_code', count(port_code)
    FROM port_call_facts ANTI JOIN ports USING (port_code)
    UNION ALL
    SELECT 'accepted_values', 'port_call_facts', 'vessel_group', count(DISTINCT vessel_group)
    FROM port_call_facts WHERE vessel_group NOT IN ('cargo', 'tanker')
    UNION ALL
    SELECT 'one_ping', 'clean_positions', '*', count(*)
    FROM (SELECT mmsi, observed_at FROM clean_positions GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'times_ordered', 'port_visits', '*', count(*)
    FROM (SELECT *, date_diff('us', entered_at, exited_at) AS lasted FROM port_visits)
    WHERE lasted < greatest(0, round(at_rest_hours * 3600e6) - 36e6)
    UNION ALL
    SELECT 'milestones_ordered', 'port_call_facts', '*', count(*)
    FROM (SELECT [entered_at, first_at_rest_at, last_at_rest_at, exited_at] AS milestones
          FROM port_call_facts)
    WHERE milestones != list_sort(milestones)
    UNION ALL
    SELECT 'no_overlap', 'port_visits', '*', count(*) FROM check_overlapping_visits
    UNION ALL
    SELECT 'disjoint', 'ports', '*', count(*) // 2
    FROM usable_ports one, usable_ports other
    WHERE one != other
      AND km(one.lat, one.lon, other.lat, other.lon) < one.radius_km + other.radius_km
)
SELECT *, violations = 0 AS passed FROM counted
