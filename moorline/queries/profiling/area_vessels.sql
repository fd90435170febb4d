SELECT mmsi,
       vessel_name: min(nullif(regexp_replace(vessel_name, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '')),
       pings: count(*),
       first_seen: min(base_date_time),
       last_seen: max(base_date_time),
       slowest: min(sog),
       fastest: max(sog)
FROM area_reports
GROUP BY mmsi
