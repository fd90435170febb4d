WITH cells AS (
    FROM (SELECT file_date, CAST(COLUMNS(* EXCLUDE (file_date)) AS TEXT) FROM ais_reports)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_date))))
)
SELECT file_date, column_name,
       row_count: count(*),
       null_rows: count(*) - count(value),
       empty_rows: count(*) FILTER (column_name != 'geometry' AND value = ''),
       space_rows:
           count(*) FILTER (column_name != 'geometry' AND regexp_full_match(value, '\p{Zs}+')),
       failed: column_name IN ('mmsi', 'base_date_time', 'geometry') AND count(value) < count(*)
FROM cells
GROUP BY file_date, column_name
