WITH listed AS MATERIALIZED (
    FROM flag_position_spikes
    LEFT JOIN (SELECT mmsi, observed_at, port_code FROM port_positions) USING (mmsi, observed_at)
)
SELECT a_visit_id, b_visit_id,
       row_seq: row_number()
           OVER (PARTITION BY a_visit_id, b_visit_id ORDER BY observed_at, port_code)::INT,
       mmsi, observed_at,
       lat: round(lat * 1000) / 1000,
       lon: round(lon * 1000) / 1000,
       sog_knots, port_code,
       kn_from_prev: round(knots_from_prev),
       kn_to_next: round(knots_to_next),
       is_position_spike
FROM overlap_report
JOIN listed USING (mmsi)
WHERE observed_at + INTERVAL 1 HOUR >= least(a_in, b_in)
  AND observed_at - INTERVAL 1 HOUR <= greatest(a_out, b_out)
  AND coalesce(port_code, a_port) IN (a_port, b_port)
QUALIFY row_seq <= 80
