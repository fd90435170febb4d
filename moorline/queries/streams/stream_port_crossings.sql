SELECT * FROM port_crossings OVER REPORTS timely_reports
