SELECT * FROM check_outcomes OVER REPORTS near_port_reports
