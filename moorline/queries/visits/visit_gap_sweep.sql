WITH labelled AS (
    SELECT *, entered_at: max(IF(since <= gap_minutes * 60e6, NULL, observed_at))
                  OVER (PARTITION BY gap_minutes, mmsi, port_code ORDER BY observed_at)
    FROM port_steps, unnest([30, 60, 120, 180, 360, 720, 1440]) choices(gap_minutes)
), visits AS (
    SELECT gap_minutes, mmsi, port_code, entered_at,
           exited_at: max(observed_at),
           pings: count(*),
           rest: sum(IF(sog_knots < 0.5 AND until <= gap_minutes * 60e6, until, 0))
    FROM labelled
    GROUP BY ALL
), judged AS (
    SELECT *, rest >= 3600e6 AND mmsi NOT IN (
        SELECT mmsi FROM identity_conflicts
        WHERE conflict_date <= exited_at AND conflict_date + 1 > entered_at) AS is_call
    FROM visits
)
SELECT gap_minutes, port_code,
       visit_count: count(*),
       single_ping_visits: count(*) FILTER (pings = 1),
       call_count: count(*) FILTER (is_call),
       at_rest_hours: sum(rest) / 3600e6
FROM judged
GROUP BY ALL
