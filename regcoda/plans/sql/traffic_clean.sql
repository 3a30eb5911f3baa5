${traffic_filings_clean}
