-- Raw reports with the coordinates of their point, where it is readable.
WITH digits AS (
    SELECT *, IF(octet_length(geometry) = 21, hex(geometry), NULL) AS wkb FROM ais_reports
), doubles AS (
    SELECT * EXCLUDE (wkb),
           list_transform([wkb[11:26], wkb[27:42]], lambda word: unhex(
               CASE wkb[1:10]
                   WHEN '0000000001' THEN word
                   WHEN '0101000000'
                       THEN array_to_string(list_reverse(regexp_extract_all(word, '..')), '')
               END)::BIT::DOUBLE) AS xy
    FROM digits
)
SELECT * EXCLUDE (xy),
       IF(isnan(xy[1]) OR isnan(xy[2]), NULL, xy[2]) AS lat,
       IF(isnan(xy[1]) OR isnan(xy[2]), NULL, xy[1]) AS lon
FROM doubles
