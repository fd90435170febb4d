WITH choices AS (
    FROM unnest([0.25, 0.5, 1, 2]::DOUBLE[]) speeds(rest_knots),
         unnest([30, 60, 120, 240]) minimums(min_rest_minutes)
), calls AS (
    SELECT rest_knots, min_rest_minutes, visit_id, mmsi, sum(held) AS rest
    FROM visit_pings, choices
    WHERE sog_knots < rest_knots
      AND visit_id IN (SELECT visit_id FROM port_visits WHERE NOT has_identity_conflict)
    GROUP BY rest_knots, min_rest_minutes, visit_id, mmsi
    HAVING rest >= min_rest_minutes * 60e6
)
SELECT rest_knots, min_rest_minutes,
       call_count: count(visit_id),
       vessel_count: count(DISTINCT mmsi),
       at_rest_hours: coalesce(sum(rest), 0) / 3600e6
FROM choices
LEFT JOIN calls USING (rest_knots, min_rest_minutes)
GROUP BY ALL
