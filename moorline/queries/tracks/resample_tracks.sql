WITH bridged AS (
    SELECT *, date_diff('us', observed_at, ahead.time) AS gap
    FROM trusted_pings
    WHERE gap <= 21600e6 AND km(ahead.lat, ahead.lon, lat, lon) / 1.852 / (gap / 1e6 / 3600) <= 60
), ticks AS (
    SELECT *,
           tick_at: unnest(range(date_trunc('hour', observed_at), ahead.time, INTERVAL 30 MINUTES))
    FROM bridged
), unwrapped AS (
    SELECT *, date_diff('us', observed_at, tick_at) / gap AS progress,
           ahead.lon - lon AS east,
           lon + IF(abs(east) > 180, east - 360 * sign(east), east) * progress AS tick_lon
    FROM ticks
    WHERE tick_at > observed_at
)
SELECT mmsi, tick_at,
       lat: lat + (ahead.lat - lat) * progress,
       lon: IF(abs(tick_lon) > 180, tick_lon - 360 * sign(tick_lon), tick_lon),
       is_interpolated: true
FROM unwrapped
UNION ALL
SELECT mmsi, observed_at, lat, lon, false
FROM trusted_pings
WHERE epoch_us(observed_at) % 1800000000 = 0
