-- uses stages
SELECT CAST(b.bin AS INTEGER) AS bin, s.lo + (b.bin - 1) * s.w AS bin_start, s.lo + b.bin * s.w AS bin_end,
       ((s.lo + (b.bin - 1) * s.w) + (s.lo + b.bin * s.w)) / 2 AS bin_center,
       CAST(count(d.report_delay_days) AS BIGINT) AS incident_count,
       count(d.report_delay_days) / (s.n * s.w) AS density
FROM (SELECT CASE WHEN min(report_delay_days) = max(report_delay_days) THEN min(report_delay_days) - 0.5 ELSE min(report_delay_days) END AS lo,
             (CASE WHEN min(report_delay_days) = max(report_delay_days) THEN max(report_delay_days) + 0.5 ELSE max(report_delay_days) END
              - CASE WHEN min(report_delay_days) = max(report_delay_days) THEN min(report_delay_days) - 0.5 ELSE min(report_delay_days) END) / 40.0 AS w,
             count(*) AS n
      FROM delayed HAVING count(*) > 0) s
CROSS JOIN (SELECT unnest(range(1, 41)) AS bin) b
LEFT JOIN delayed d
  ON (CASE WHEN d.report_delay_days >= s.lo + 40 * s.w THEN 40
           ELSE CAST(floor((d.report_delay_days - s.lo) / s.w) AS BIGINT) + 1 END) = b.bin
GROUP BY b.bin, s.lo, s.w, s.n
