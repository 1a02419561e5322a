SELECT * FROM carrier_summary
