"""Table readers and writers: typed scans, spreadsheet import, clustered copies."""
