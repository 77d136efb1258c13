WITH published AS (
    SELECT make_date(split_part(object_key, '/', 1)::INT, split_part(object_key, '/', 2)::INT, 1)
               AS first_day, true AS listed
    FROM source_objects
    WHERE regexp_full_match(object_key, '[1-9][0-9]{3}/([1-9]|1[0-2])/main\.nc')
),
loaded AS (
    SELECT date_trunc('month', ts)::DATE AS first_day, count(*) AS n,
           count(DISTINCT (lat, lon)) AS points, count(DISTINCT ts) FILTER (on_hour) AS hour_count
    FROM weather GROUP BY ALL
)
SELECT year(first_day)::INT AS cal_year, month(first_day)::INT AS cal_month,
       listed IS NOT NULL AS published, coalesce(n, 0) AS row_count,
       coalesce(points, 0) AS point_count, coalesce(hour_count, 0)::INT AS hours_loaded,
       (24 * day(last_day(first_day)))::INT AS hours_expected,
       CASE WHEN listed IS NULL THEN 'unpublished' WHEN n IS NULL THEN 'not_loaded'
            WHEN hour_count = hours_expected THEN 'complete' ELSE 'partial' END AS status
FROM published FULL JOIN loaded USING (first_day)
