-- uses stages
, days AS (
    SELECT zone_id, crime_against_category, CAST(offense_date AS DATE) AS day, any_value(zone_name) AS zone_name, count(*) AS incident_count
    FROM recent WHERE zone_id IS NOT NULL GROUP BY ALL
), usual AS (
    SELECT d.*, (SELECT coalesce(sum(b.incident_count), 0) / 28.0 FROM days b
                 WHERE b.zone_id = d.zone_id AND b.crime_against_category = d.crime_against_category
                   AND b.day BETWEEN d.day - 28 AND d.day - 1) AS baseline
    FROM days d
)
SELECT zone_id, crime_against_category, day, zone_name, incident_count, baseline FROM usual
WHERE incident_count >= 3 AND incident_count > baseline + 3 * sqrt(baseline)
  AND day >= (SELECT CAST(min(offense_date) AS DATE) + 28 FROM recent)
