-- uses stages
SELECT * FROM joined
