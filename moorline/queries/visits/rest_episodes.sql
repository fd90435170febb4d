WITH labelled AS (
    SELECT *, count(IF(sog_knots < 0.5, NULL, 1))
                  OVER (PARTITION BY visit_id ORDER BY observed_at) AS moving_pings_so_far
    FROM visit_pings
)
SELECT visit_id,
       episode_seq: rank() OVER (PARTITION BY visit_id ORDER BY moving_pings_so_far),
       mmsi, port_code,
       started_at: min(observed_at),
       ended_at: max(observed_at + to_microseconds(held)),
       ping_count: count(*),
       rest_hours: sum(held) / 3600e6
FROM labelled
WHERE sog_knots < 0.5
GROUP BY visit_id, mmsi, port_code, moving_pings_so_far
