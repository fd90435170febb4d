SELECT 'clean_positions' AS table_name, count(*) AS row_count, count(DISTINCT mmsi) AS vessel_count
FROM clean_positions
UNION ALL SELECT 'vessel_profiles', count(*), count(DISTINCT mmsi) FROM vessel_profiles
UNION ALL SELECT 'flag_position_spikes', count(*), count(DISTINCT mmsi) FROM flag_position_spikes
UNION ALL SELECT 'identity_conflicts', count(*), count(DISTINCT mmsi) FROM identity_conflicts
UNION ALL SELECT 'port_positions', count(*), count(DISTINCT mmsi) FROM port_positions
UNION ALL SELECT 'port_visits', count(*), count(DISTINCT mmsi) FROM port_visits
UNION ALL SELECT 'port_call_facts', count(*), count(DISTINCT mmsi) FROM port_call_facts
