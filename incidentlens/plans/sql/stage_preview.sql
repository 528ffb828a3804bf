-- uses stages
SELECT *, CAST(row_number() OVER (ORDER BY report_number COLLATE "binary") AS INTEGER) AS position
FROM clean
QUALIFY position <= 10
