-- Reports with a vessel, a time and a place, ranked within their key; rank 1 becomes the ping.
WITH stripped AS (
    SELECT * REPLACE (
        nullif(regexp_replace(vessel_name, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS vessel_name,
        nullif(regexp_replace(imo, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS imo,
        nullif(regexp_replace(call_sign, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS call_sign)
    FROM located_reports
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND mmsi NOTNULL AND base_date_time NOTNULL
)
SELECT *, row_number() OVER (
    PARTITION BY mmsi, base_date_time
    ORDER BY sog, status, lat, lon, file_date, cog, heading, vessel_name, imo, call_sign,
             vessel_type, length, width, draft, transceiver) AS preference
FROM stripped
