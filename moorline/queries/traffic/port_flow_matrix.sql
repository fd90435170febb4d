SELECT from_port, to_port,
       leg_count: count(*),
       vessel_count: count(DISTINCT mmsi),
       min_transit_hours: min(transit_hours),
       median_transit_hours: median(transit_hours),
       origin_share: count(*) / sum(count(*)) OVER (PARTITION BY from_port)
FROM voyage_legs
GROUP BY from_port, to_port
