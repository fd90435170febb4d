WITH reported AS (
    SELECT visit_id, mmsi, port_code,
           drafts: list(draft_m ORDER BY observed_at) FILTER (draft_m > 0 AND draft_m <= 25.5)
    FROM visit_pings
    WHERE visit_id IN (SELECT port_call_id FROM port_call_facts)
    GROUP BY ALL
)
SELECT port_call_id: visit_id, mmsi, port_code,
       draft_in_m: drafts[1],
       draft_out_m: drafts[-1],
       draft_change_m: round((draft_out_m - draft_in_m) * 10) / 10,
       cargo_move: CASE WHEN abs(draft_change_m) < 0.3 THEN 'unchanged'
                        WHEN draft_change_m > 0 THEN 'loaded'
                        WHEN draft_change_m < 0 THEN 'discharged'
                        ELSE 'unknown' END
FROM reported
