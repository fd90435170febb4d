SELECT file_date,
       source_rows: count(*) FILTER (stage = 'source'),
       landed_rows: count(*) FILTER (stage = 'landed'),
       valid_rows: count(*) FILTER (stage = 'valid'),
       clean_pings: count(*) FILTER (stage = 'clean'),
       in_scope_pings: count(*) FILTER (stage = 'in scope'),
       trusted_pings: count(*) FILTER (stage = 'trusted'),
       in_port_pings: count(*) FILTER (stage = 'in port'),
       in_call_pings: count(*) FILTER (stage = 'in call')
FROM (SELECT file_date, 'source' AS stage FROM ais_reports
      UNION ALL FROM stage_survivors OVER REPORTS near_port_reports)
GROUP BY file_date
