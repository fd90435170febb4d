WITH spans AS (
    SELECT a_visit_id: one.visit_id, b_visit_id: other.visit_id, mmsi,
           a_port: one.port_code, b_port: other.port_code,
           overlap_from: greatest(one.entered_at, other.entered_at),
           overlap_to: least(one.exited_at, other.exited_at),
           conflicted: one.has_identity_conflict OR other.has_identity_conflict
    FROM visit_overlaps
), listed AS (
    SELECT mmsi, observed_at, codes: list(inside.port_code),
           jumps: bool_or(greatest(track.knots_from_prev, track.knots_to_next) > 60)
    FROM flag_position_spikes track
    LEFT JOIN port_positions inside USING (mmsi, observed_at)
    GROUP BY ALL
), evidence AS (
    SELECT spans.*,
           shared_pings: count(*) FILTER (list_has_all(codes, [a_port, b_port])),
           jump_pings: count(*) FILTER (jumps)
    FROM spans
    LEFT JOIN listed ON listed.mmsi = spans.mmsi AND observed_at BETWEEN overlap_from AND overlap_to
    GROUP BY ALL
)
SELECT * EXCLUDE (conflicted),
       cause: CASE WHEN conflicted THEN 'identity_conflict'
                   WHEN shared_pings > 0 THEN 'overlapping_circles'
                   WHEN jump_pings > 0 THEN 'bad_fix' ELSE 'round_trip' END
FROM evidence
