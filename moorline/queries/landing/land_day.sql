SELECT * FROM near_port_reports WHERE file_date = DATE '2024-01-15'
