SELECT mmsi, observed_at: base_date_time, lat, lon, sog_knots: sog, cog_deg: cog,
       heading_deg: heading, vessel_name, imo, call_sign, vessel_type_code: vessel_type,
       nav_status_code: status, length_m: length, width_m: width, draft_m: draft,
       transceiver_class: transceiver, is_implausible_speed: sog > 50, source_date: file_date
FROM valid_reports
WHERE preference = 1
