-- Every ping with the step that led to it, from the vessel's latest earlier ping.
SELECT here.*,
       before.observed_at AS previous_at,
       km(before.lat, before.lon, here.lat, here.lon) AS step_km,
       (epoch_us(here.observed_at) - epoch_us(before.observed_at)) / 1e6 AS step_seconds,
       step_km / 1.852 / (step_seconds / 3600) AS step_knots
FROM clean_positions here
ASOF LEFT JOIN clean_positions before
    ON before.mmsi = here.mmsi AND before.observed_at < here.observed_at
