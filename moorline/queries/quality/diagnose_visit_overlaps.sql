SELECT * FROM overlap_causes OVER REPORTS near_port_reports
