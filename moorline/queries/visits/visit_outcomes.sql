WITH judged AS (
    SELECT port_code, list_position([
        has_identity_conflict, first_at_rest_at ISNULL, at_rest_hours < 1,
        starts_at_window_edge OR ends_at_window_edge, true], true) AS outcome
    FROM port_visits
)
SELECT port_code,
       visit_count: count(outcome),
       quarantined: count(*) FILTER (outcome = 1),
       passed_through: count(*) FILTER (outcome = 2),
       short_stops: count(*) FILTER (outcome = 3),
       incomplete_calls: count(*) FILTER (outcome = 4),
       complete_calls: count(*) FILTER (outcome = 5)
FROM ports
LEFT JOIN judged USING (port_code)
GROUP BY port_code
