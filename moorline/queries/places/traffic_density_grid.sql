SELECT cells_per_degree,
       cell_y: floor(lat * cells_per_degree)::INT,
       cell_x: floor(lon * cells_per_degree)::INT,
       ping_count: count(*),
       vessel_count: count(DISTINCT mmsi),
       rest_pings: count(*) FILTER (sog_knots < 0.5),
       mean_sog: avg(sog_knots) FILTER (sog_knots BETWEEN 0 AND 50)
FROM trusted_pings, unnest([1, 8, 64]) grids(cells_per_degree)
GROUP BY ALL
