-- uses stages
SELECT report_number, seq, record FROM merged WHERE variant = 'incremental'
