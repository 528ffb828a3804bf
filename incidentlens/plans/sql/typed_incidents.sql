-- uses stages
SELECT * FROM typed
