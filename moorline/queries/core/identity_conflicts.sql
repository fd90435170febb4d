SELECT mmsi,
       conflict_date: CAST(observed_at AS DATE),
       impossible_jumps: count(*) FILTER (knots_from_prev > 60)
FROM flag_position_spikes
GROUP BY ALL
HAVING impossible_jumps >= 5
