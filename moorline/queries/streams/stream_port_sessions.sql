SELECT * FROM port_sessions OVER REPORTS timely_reports
