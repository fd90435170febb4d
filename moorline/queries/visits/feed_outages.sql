WITH silences AS MATERIALIZED (FROM port_pauses WHERE silent_to > silent_from + INTERVAL 3 HOURS)
SELECT silences.*,
       silent_hours: date_diff('us', silent_from, silent_to) / 3600e6,
       other_ports_heard: count(DISTINCT ping.port_code)
FROM silences
JOIN port_pings ping ON observed_at > silent_from AND observed_at < silent_to
GROUP BY ALL
