-- uses stages
, placed AS (
    SELECT zone_id, beat FROM joined WHERE zone_id IS NOT NULL
), others AS (
    SELECT * FROM placeholder_free WHERE source = 'store'
      AND crime_against_category <> 'NOT_A_CRIME' AND report_number IS NOT NULL AND report_date_time IS NOT NULL AND offense_date IS NOT NULL
      AND offense_sub_category IS NOT NULL AND offense_category IS NOT NULL AND offense_code IS NOT NULL AND offense_code_description IS NOT NULL
      AND precinct IS NOT NULL AND sector IS NOT NULL AND beat IS NOT NULL AND neighborhood IS NOT NULL
), shapes AS (
    SELECT *, CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(longitude AS DOUBLE) END AS x,
           CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(latitude AS DOUBLE) END AS y
    FROM others
), unplaced AS (
    SELECT beat FROM joined WHERE zone_id IS NULL
    UNION ALL
    SELECT beat FROM shapes WHERE x IS NULL OR y IS NULL OR latitude IN ('REDACTED', '-1.0') OR (x = 0 AND y = 0)
), spread AS (
    SELECT p.zone_id, 1.0 / (SELECT count(*) FROM placed q WHERE q.beat = u.beat) AS part
    FROM unplaced u JOIN placed p ON p.beat = u.beat
    UNION ALL
    SELECT p.zone_id, 1.0 / (SELECT count(*) FROM placed) FROM unplaced u, placed p
    WHERE u.beat NOT IN (SELECT beat FROM placed)
), counts AS (
    SELECT zone_id, name AS zone_name, (SELECT count(*) FROM placed p WHERE p.zone_id = z.zone_id) AS placed_count,
           coalesce((SELECT sum(part) FROM spread s WHERE s.zone_id = z.zone_id), 0.0) AS added_count
    FROM zones z
)
SELECT *, placed_count + added_count AS estimated_count FROM counts
