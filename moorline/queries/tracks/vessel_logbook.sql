SELECT * FROM logbook_runs OVER REPORTS near_port_reports
