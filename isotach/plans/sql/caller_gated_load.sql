WITH RECURSIVE runs AS (
    SELECT run::DATE AS run_date, (run - INTERVAL 1 MONTH)::DATE AS first_day,
           year(first_day) AS file_year, month(first_day) AS file_month
    FROM generate_series(DATE '2020-11-01', DATE '2021-01-01', INTERVAL 1 MONTH) AS dates (run)
),
offers AS (
    SELECT run_date, first_day, count(var_name) > 0 AS reached, avg((reading IS NULL)::INT) AS share,
           count(*) FILTER (time0 < first_day OR time0 >= run_date) AS strays
    FROM runs LEFT JOIN loadable_cells USING (file_year, file_month) GROUP BY ALL
),
new_keys AS (
    SELECT * FROM (
        SELECT run_date, time0 AS ts, lat, lon
        FROM loadable_cells JOIN runs USING (file_year, file_month)
        GROUP BY ALL HAVING count(DISTINCT var_name) = 8
    ) ANTI JOIN facts USING (ts, lat, lon)
),
gains AS (
    SELECT run_date, count(ts) AS added, max(ts) AS newest
    FROM runs LEFT JOIN new_keys USING (run_date) GROUP BY ALL
),
states AS (
    SELECT DATE '2020-10-01' AS after_run, NULL::BIGINT AS gap, false AS inserts,
           max(ts) AS latest, count(*) AS table_rows
    FROM facts
    UNION ALL
    SELECT run_date, first_day - latest::DATE AS days,
           (reached AND share < 0.2 AND days <= 1 AND strays = 0) IS TRUE AS goes_in,
           if(goes_in, greatest(latest, newest), latest), table_rows + if(goes_in, added, 0)
    FROM states JOIN offers ON first_day = after_run JOIN gains USING (run_date)
),
results AS (
    SELECT *, (
        SELECT count(DISTINCT ts::DATE)
        FROM (SELECT ts FROM facts UNION SELECT ts FROM new_keys n WHERE n.run_date = o.run_date)
        WHERE ts >= first_day AND ts < o.run_date
    ) AS days
    FROM offers o JOIN states ON run_date = after_run
)
SELECT run_date, check_name, if(is_run, found::DOUBLE, NULL) AS actual,
       CASE WHEN is_run IS NOT TRUE THEN 'skipped' WHEN holds THEN 'passed' ELSE 'failed' END
       AS outcome, table_rows
FROM results, LATERAL (VALUES
    ('missing_share', reached, share, share < 0.2),
    ('gap_days', reached AND share < 0.2, gap, gap <= 1),
    ('stray_rows', reached AND share < 0.2 AND gap <= 1, strays, strays = 0),
    ('days_loaded', inserts, days, days = run_date - first_day)
) AS checks (check_name, is_run, found, holds)
