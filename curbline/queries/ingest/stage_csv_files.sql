SELECT * FROM ${csv_trips} WHERE file_name GLOB '*2020*.csv'
