-- uses stages
SELECT cursor_date, cursor_date <= today AS due FROM store_cursor
