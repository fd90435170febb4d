SELECT port_code,
       vessel_group: coalesce(call.vessel_group, 'all'),
       call_count: count(*),
       vessel_count: count(DISTINCT mmsi),
       mean_hours: avg(time_in_port_hours),
       median_hours: quantile_cont(time_in_port_hours, 0.5),
       p90_hours: quantile_cont(time_in_port_hours, 0.9),
       median_approach_minutes: quantile_cont(approach_minutes, 0.5),
       rest_share: sum(at_rest_hours) / sum(time_in_port_hours)
FROM port_call_facts call
WHERE is_complete
GROUP BY port_code, ROLLUP (call.vessel_group)
