SELECT * EXCLUDE (latest) FROM port_alerts OVER REPORTS timely_reports
