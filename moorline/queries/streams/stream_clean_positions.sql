SELECT * FROM clean_positions OVER REPORTS timely_reports
