-- include: star
-- Raw, staged and quarantined line value per source.
, r AS (SELECT source_db, count(*) AS lines, CAST(sum(unit_price * quantity) AS DECIMAL(38,4)) AS raw_total
        FROM lines GROUP BY 1),
s AS (SELECT source_db, count(*) AS staged_lines, sum(total_price) AS staged_total,
             count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined_lines,
             sum(total_price) FILTER (WHERE reason IS NOT NULL) AS quarantined_total
      FROM flagged GROUP BY 1)
SELECT r.source_db, r.lines, r.raw_total, coalesce(s.staged_lines, 0) AS staged_lines,
       CAST(coalesce(s.staged_total, 0) AS DECIMAL(38,4)) AS staged_total,
       coalesce(s.quarantined_lines, 0) AS quarantined_lines,
       CAST(coalesce(s.quarantined_total, 0) AS DECIMAL(38,4)) AS quarantined_total
FROM r LEFT JOIN s ON s.source_db = r.source_db
