SELECT mmsi, port_code, observed_at, visit_seq,
       seconds_since_prev: IF(observed_at > entered_at, since, NULL) / 1e6,
       seconds_to_next: nullif(held, 0) / 1e6
FROM visit_pings
