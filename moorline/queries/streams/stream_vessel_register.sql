SELECT * FROM vessel_register OVER REPORTS timely_reports
