-- uses stages
SELECT store_key AS report_number, offense_date_text AS raw_text,
       CASE WHEN regexp_full_match(offense_date_text, '[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,3})?')
            THEN offense_date_text
            WHEN regexp_full_match(offense_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                 AND TRY_CAST(offense_date_text AS TIMESTAMP) IS NOT NULL
            THEN replace(offense_date_text, ' ', 'T') || '.000' END AS repaired
FROM field_values WHERE source = 'store' AND offense_date_text IS NOT NULL
