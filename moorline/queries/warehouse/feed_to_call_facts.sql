SELECT * FROM port_call_facts OVER REPORTS near_port_reports
