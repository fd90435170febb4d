SELECT * FROM table_sizes OVER REPORTS near_port_reports
