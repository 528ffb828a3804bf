-- Shared stages of the incident datasets, as DuckDB CTEs over the tables
-- feed_records, incident_store and zones. A dataset file whose first line is
-- "-- uses stages" is run as WITH <these stages> <its SELECT>.
feed_parsed AS (
    SELECT seq, fetched_at, page_day, page_offset, body,
           CASE WHEN json_valid(body) THEN
               CASE WHEN json_type(body) = 'OBJECT' THEN CAST(CAST(body AS JSON) AS MAP(VARCHAR, VARCHAR)) END
           END AS record
    FROM feed_records
),
feed_keyed AS (
    SELECT seq, any_value(page_day) AS page_day, any_value(fetched_at) AS fetched_at,
           any_value(record['report_number']) AS report_number, any_value(record) AS record
    FROM feed_parsed
    WHERE record IS NOT NULL AND record['report_number'] IS NOT NULL
    GROUP BY seq
),
store_cursor AS (
    SELECT coalesce(CAST(max(CASE WHEN regexp_full_match(record['offense_date'], '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?)?')
                                  THEN TRY_CAST(record['offense_date'] AS TIMESTAMP) END) AS DATE) + 1,
                    DATE '2025-01-01') AS cursor_date,
           DATE '2026-01-31' AS today
    FROM incident_store
),
merge_inputs AS (
    SELECT v.variant, s.report_number, s.seq, s.record
    FROM incident_store s, (VALUES ('upsert'), ('incremental'), ('lookback')) v(variant)
    UNION ALL
    SELECT 'upsert', report_number, seq, record FROM feed_keyed
    UNION ALL
    SELECT 'incremental', f.report_number, f.seq, f.record FROM feed_keyed f, store_cursor c
    WHERE f.page_day BETWEEN c.cursor_date AND c.today
    UNION ALL
    SELECT 'lookback', f.report_number, f.seq, f.record FROM feed_keyed f, store_cursor c
    WHERE f.page_day BETWEEN c.cursor_date - 30 AND c.today
    UNION ALL
    SELECT 'backfill', report_number, seq, record FROM feed_keyed
    WHERE page_day BETWEEN DATE '2025-01-01' AND DATE '2026-01-31'
),
merge_entries AS (
    SELECT variant, report_number, seq, e.key AS field, e.value AS value, pos
    FROM (SELECT variant, report_number, seq, unnest(map_entries(record)) AS e,
                 unnest(range(1, CAST(cardinality(record) AS BIGINT) + 1)) AS pos
          FROM merge_inputs)
),
merge_fields AS (
    SELECT variant, report_number, field,
           max({'seq': seq, 'value': value}) AS latest, min({'seq': seq, 'pos': pos}) AS first
    FROM merge_entries GROUP BY ALL
),
merged AS (
    SELECT k.variant, k.report_number, k.seq,
           coalesce(m.record, MAP {}::MAP(VARCHAR, VARCHAR)) AS record
    FROM (SELECT variant, report_number, max(seq) AS seq FROM merge_inputs GROUP BY ALL) k
    LEFT JOIN (SELECT variant, report_number,
                      map_from_entries(list({'key': field, 'value': latest.value} ORDER BY first.seq, first.pos)) AS record
               FROM merge_fields GROUP BY ALL) m
      ON m.variant = k.variant AND m.report_number = k.report_number
),
record_sources AS (
    SELECT 'store' AS source, report_number AS store_key, record FROM incident_store
    UNION ALL
    SELECT 'feed', NULL, record FROM feed_parsed WHERE record IS NOT NULL
    UNION ALL
    SELECT 'ingested', report_number, record FROM merged WHERE variant = 'incremental'
),
field_values AS (
    SELECT
        source, store_key,
        list_filter(map_entries(record), lambda e: lower(e.key) = 'report_number')[1].value AS report_number,
        list_filter(map_entries(record), lambda e: lower(e.key) = 'report_date_time')[1].value AS report_date_time_text,
        list_filter(map_entries(record), lambda e: lower(e.key) = 'offense_date')[1].value AS offense_date_text,
        list_filter(map_entries(record), lambda e: lower(e.key) = 'nibrs_crime_against_category')[1].value AS nibrs_crime_against_category,
        list_filter(map_entries(record), lambda e: lower(e.key) = 'offense_sub_category')[1].value AS offense_sub_category,
        list_filter(map_entries(record), lambda e: lower(e.key) = 'offense_category')[1].value AS offense_category,
        list_filter(map_entries(record), lambda e: lower(e.key) = 'nibrs_offense_code')[1].value AS nibrs_offense_code,
        list_filter(map_entries(record), lambda e: lower(e.key) = 'nibrs_offense_code_description')[1].value AS nibrs_offense_code_description,
        list_filter(map_entries(record), lambda e: lower(e.key) = 'precinct')[1].value AS precinct,
        list_filter(map_entries(record), lambda e: lower(e.key) = 'sector')[1].value AS sector,
        list_filter(map_entries(record), lambda e: lower(e.key) = 'beat')[1].value AS beat,
        list_filter(map_entries(record), lambda e: lower(e.key) = 'neighborhood')[1].value AS neighborhood,
        list_filter(map_entries(record), lambda e: lower(e.key) = 'longitude')[1].value AS longitude,
        list_filter(map_entries(record), lambda e: lower(e.key) = 'latitude')[1].value AS latitude
    FROM record_sources
),
typed_all AS (
    SELECT
        source, report_number,
        CASE WHEN regexp_full_match(report_date_time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?)?')
             THEN TRY_CAST(report_date_time_text AS TIMESTAMP) END AS report_date_time,
        CASE WHEN regexp_full_match(offense_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?)?')
             THEN TRY_CAST(offense_date_text AS TIMESTAMP) END AS offense_date,
        nibrs_crime_against_category, offense_sub_category, offense_category, nibrs_offense_code,
        nibrs_offense_code_description, precinct, sector, beat, neighborhood, longitude, latitude
    FROM field_values
),
typed AS (
    SELECT * EXCLUDE (source) FROM typed_all WHERE source = 'store'
),
screened AS (
    SELECT DISTINCT
        source, report_number, report_date_time, offense_date,
        nibrs_crime_against_category AS crime_against_category, offense_sub_category, offense_category,
        nibrs_offense_code AS offense_code, nibrs_offense_code_description AS offense_code_description,
        precinct, sector, beat, neighborhood, longitude, latitude
    FROM typed_all
),
placeholder_free AS (
    SELECT * FROM screened
    WHERE crime_against_category IS DISTINCT FROM '-' AND precinct IS DISTINCT FROM '-'
),
coordinates AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
        CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(latitude AS DOUBLE) END AS latitude)
    FROM placeholder_free
    WHERE latitude IS NULL OR latitude NOT IN ('REDACTED', '-1.0')
),
clean_all AS (
    SELECT source, report_number, report_date_time, date_trunc('second', offense_date) AS offense_date,
           crime_against_category, offense_sub_category, offense_category, offense_code,
           offense_code_description, precinct, sector, beat, neighborhood, longitude, latitude
    FROM coordinates
    WHERE report_number IS NOT NULL AND report_date_time IS NOT NULL AND offense_date IS NOT NULL
      AND crime_against_category IS NOT NULL AND offense_sub_category IS NOT NULL
      AND offense_category IS NOT NULL AND offense_code IS NOT NULL AND offense_code_description IS NOT NULL
      AND precinct IS NOT NULL AND sector IS NOT NULL AND beat IS NOT NULL AND neighborhood IS NOT NULL
      AND longitude IS NOT NULL AND latitude IS NOT NULL
      AND crime_against_category <> 'NOT_A_CRIME'
      AND NOT (longitude = 0 AND latitude = 0)
),
clean AS (
    SELECT * EXCLUDE (source) FROM clean_all WHERE source = 'store'
),
zone_shapes AS (
    SELECT zone_id, name AS zone_name, area_name, geometry_type,
           CASE WHEN json_extract_string(geometry, '$.type') = 'Polygon'
                THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
                ELSE CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS coordinates
    FROM zones
),
zone_parts AS (
    SELECT zone_id, part, coordinates[part] AS rings
    FROM (SELECT zone_id, coordinates, unnest(range(1, len(coordinates) + 1)) AS part FROM zone_shapes)
),
zone_rings AS (
    SELECT zone_id, part, ring, rings[ring] AS pts
    FROM (SELECT zone_id, part, rings, unnest(range(1, len(rings) + 1)) AS ring FROM zone_parts)
),
zone_edges AS (
    SELECT zone_id, part, ring,
           pts[i][1] AS x1, pts[i][2] AS y1, pts[i % len(pts) + 1][1] AS x2, pts[i % len(pts) + 1][2] AS y2
    FROM (SELECT zone_id, part, ring, pts, unnest(range(1, len(pts) + 1)) AS i FROM zone_rings)
),
zone_boxes AS (
    SELECT zone_id, min(least(x1, x2)) AS min_x, max(greatest(x1, x2)) AS max_x,
           min(least(y1, y2)) AS min_y, max(greatest(y1, y2)) AS max_y
    FROM zone_edges GROUP BY zone_id
),
points AS (
    SELECT DISTINCT source, longitude AS px, latitude AS py FROM clean_all
),
ring_tests AS (
    SELECT p.source, p.px, p.py, e.zone_id, e.part, e.ring,
           sum(CASE WHEN ((e.y1 > p.py) <> (e.y2 > p.py))
                     AND ((e.x2 - e.x1) * (p.py - e.y1) - (p.px - e.x1) * (e.y2 - e.y1)) * (e.y2 - e.y1) > 0
                    THEN 1 ELSE 0 END) AS crossings,
           bool_or(((e.x2 - e.x1) * (p.py - e.y1) - (p.px - e.x1) * (e.y2 - e.y1)) = 0
                   AND p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
    FROM points p
    JOIN zone_boxes b ON p.px BETWEEN b.min_x AND b.max_x AND p.py BETWEEN b.min_y AND b.max_y
    JOIN zone_edges e ON e.zone_id = b.zone_id
    GROUP BY ALL
),
part_tests AS (
    SELECT source, px, py, zone_id, part, bool_or(on_edge) AS on_edge,
           bool_or(ring = 1 AND crossings % 2 = 1) AS in_outer,
           bool_or(ring > 1 AND crossings % 2 = 1) AS in_hole
    FROM ring_tests GROUP BY ALL
),
hits AS (
    SELECT source, px, py, zone_id FROM part_tests GROUP BY ALL
    HAVING NOT bool_or(on_edge) AND bool_or(in_outer AND NOT in_hole)
),
joined_all AS (
    SELECT c.*, {'x': c.longitude, 'y': c.latitude} AS geometry, z.zone_id, z.zone_name, z.area_name
    FROM clean_all c
    LEFT JOIN hits h ON h.source = c.source AND h.px = c.longitude AND h.py = c.latitude
    LEFT JOIN zone_shapes z ON z.zone_id = h.zone_id
),
joined AS (
    SELECT * EXCLUDE (source) FROM joined_all WHERE source = 'store'
),
faceted AS (
    SELECT * FROM joined
    WHERE offense_date IS NOT NULL AND neighborhood IS NOT NULL
      AND offense_sub_category IS NOT NULL AND precinct IS NOT NULL
),
recent AS (
    SELECT * FROM faceted
    WHERE offense_date >= TIMESTAMP '2025-01-01' AND report_date_time >= TIMESTAMP '2025-01-01'
),
with_delay AS (
    SELECT *, CAST(floor((epoch_us(report_date_time) - epoch_us(offense_date)) / 86400000000.0) AS BIGINT) AS report_delay_days
    FROM recent
),
delayed AS (
    SELECT * FROM with_delay WHERE report_delay_days BETWEEN 0 AND 60
)
