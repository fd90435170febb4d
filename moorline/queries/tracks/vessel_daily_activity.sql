SELECT mmsi,
       activity_date: CAST(observed_at AS DATE),
       ping_count: count(*),
       spike_count: count(*) FILTER (is_position_spike),
       impossible_jumps: count(*) FILTER (knots_from_prev > 60),
       implausible_speeds: count(*) FILTER (is_implausible_speed),
       sailed_km: sum(IF(knots_from_prev <= 60, step_km, 0)),
       is_stationary: bool_and(sog_knots < 0.5) IS TRUE
FROM flag_position_spikes
JOIN (SELECT mmsi, observed_at, step_km FROM ping_steps) USING (mmsi, observed_at)
GROUP BY ALL
