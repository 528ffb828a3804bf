-- uses stages
SELECT CAST(count(*) AS BIGINT) AS typed_rows, CAST(count(DISTINCT row_text) AS BIGINT) AS distinct_rows,
       CAST(count(*) - count(DISTINCT row_text) AS BIGINT) AS duplicate_rows, count(*) > count(DISTINCT row_text) AS had_duplicates
FROM (SELECT CAST(row(report_number, report_date_time, offense_date, nibrs_crime_against_category, offense_sub_category,
                       offense_category, nibrs_offense_code, nibrs_offense_code_description, precinct, sector, beat,
                       neighborhood, longitude, latitude) AS VARCHAR) AS row_text
      FROM typed_all WHERE source = 'feed')
