-- uses stages
, spellings AS (
    UNPIVOT (SELECT neighborhood, precinct, crime_against_category, offense_category, offense_sub_category, offense_code_description FROM clean)
    ON COLUMNS(*) INTO NAME field VALUE spelling
), counts AS (
    SELECT field, spelling, count(*) AS spelling_count,
           lower(trim(regexp_replace(nfc_normalize(spelling), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS same
    FROM spellings GROUP BY ALL
)
SELECT field, spelling, first_value(spelling) OVER (PARTITION BY field, same ORDER BY spelling_count DESC, spelling) AS label, spelling_count,
       CAST(sum(spelling_count) OVER (PARTITION BY field, same) AS BIGINT) AS label_count
FROM counts
