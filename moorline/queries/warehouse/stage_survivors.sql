-- One row for each report or ping and each stage that it survives.
SELECT file_date, 'landed' AS stage FROM ais_reports
UNION ALL SELECT file_date, 'valid' FROM valid_reports
UNION ALL SELECT source_date, 'clean' FROM clean_positions
UNION ALL SELECT source_date, 'in scope' FROM flag_position_spikes
UNION ALL SELECT source_date, 'trusted' FROM trusted_pings
UNION ALL SELECT source_date, 'in port' FROM port_positions GROUP BY mmsi, observed_at, source_date
UNION ALL SELECT source_date, 'in call' FROM visit_pings
          WHERE visit_id IN (SELECT port_call_id FROM port_call_facts)
          GROUP BY mmsi, observed_at, source_date
