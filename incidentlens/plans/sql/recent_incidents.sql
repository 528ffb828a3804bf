-- uses stages
SELECT * FROM recent
