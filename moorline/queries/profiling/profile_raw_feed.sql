SELECT file_date,
       row_count: count(*),
       duplicated_groups: count(*) FILTER (copy = 2),
       extra_rows: nullif(count(*) FILTER (copy > 1), 0),
       sog_null: count(*) - count(sog),
       sog_over_50: count(IF(sog > 50, 1, NULL)),
       sog_max: max(sog),
       imo_null: count(*) - count(imo),
       imo_blank: count(imo) - count(nullif(imo, '')),
       invalid_coordinates: count(IF(abs(lat) > 90 OR abs(lon) > 180, 1, NULL))
FROM (SELECT *, row_number() OVER (PARTITION BY file_date, mmsi, base_date_time) AS copy
      FROM located_reports)
GROUP BY file_date
