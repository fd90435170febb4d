WITH before AS MATERIALIZED (FROM near_port_reports),
     after AS MATERIALIZED (FROM near_port_reports OVER REPORTS current_reports),
     added AS MATERIALIZED (FROM after EXCEPT ALL FROM before),
     removed AS MATERIALIZED (FROM before EXCEPT ALL FROM after)
SELECT *,
       rows_before: (SELECT count(*) FROM before WHERE file_date = edition.file_date),
       rows_after: (SELECT count(*) FROM after WHERE file_date = edition.file_date),
       rows_added: (SELECT count(*) FROM added WHERE file_date = edition.file_date),
       rows_removed: (SELECT count(*) FROM removed WHERE file_date = edition.file_date)
FROM current_revisions edition
