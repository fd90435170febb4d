WITH nearest AS (
    SELECT mmsi, observed_at, port: first(port_code ORDER BY distance_to_port_km, port_code)
    FROM port_positions GROUP BY ALL
), judged AS (
    SELECT mmsi, observed_at, port, ends: ahead.time,
           state: CASE WHEN ahead.time > observed_at + INTERVAL 6 HOURS THEN 'unseen'
                       WHEN EXISTS (FROM identity_conflicts shared WHERE shared.mmsi = ping.mmsi
                                    AND conflict_date IN (ping.observed_at::DATE, ahead.time::DATE))
                       THEN 'quarantined'
                       WHEN sog_knots < 0.5 THEN 'at rest' ELSE 'moving' END
    FROM trusted_pings ping
    LEFT JOIN nearest USING (mmsi, observed_at)
    WHERE ahead NOTNULL
), placed AS (
    SELECT *, port_code: IF(state IN ('at rest', 'moving'), port, NULL) FROM judged
), islands AS (
    SELECT *, island: rank() OVER (PARTITION BY mmsi ORDER BY observed_at)
                    - rank() OVER (PARTITION BY mmsi, state, port_code ORDER BY observed_at)
    FROM placed
)
SELECT mmsi, started_at: min(observed_at), ended_at: max(ends), state, port_code,
       duration_hours: (epoch_us(ended_at) - epoch_us(started_at)) / 3600e6, step_count: count(*)
FROM islands
GROUP BY mmsi, state, port_code, island
