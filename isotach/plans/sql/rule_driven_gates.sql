WITH measured AS (
    SELECT rule_id, gate_name, comparator, if(isfinite(expected), expected, NULL) AS bound,
           CASE WHEN statistic = 'count' AND field_name = 'time0' THEN count(time0)
                WHEN field_name IN ('lat', 'lon', 'reading') THEN CASE statistic
                    WHEN 'count' THEN count(x) WHEN 'min' THEN min(x) WHEN 'max' THEN max(x) END
           END::DOUBLE AS found
    FROM (
        SELECT *, CASE field_name WHEN 'lat' THEN lat WHEN 'lon' THEN lon ELSE reading END AS x
        FROM check_rules LEFT JOIN staged USING (var_name)
    )
    GROUP BY rule_id, gate_name, comparator, expected, statistic, field_name
),
ordered AS (
    SELECT *, min(if(CASE comparator WHEN 'eq' THEN found = bound WHEN 'gt' THEN found > bound
                                     WHEN 'lt' THEN found < bound END, NULL, rule_id))
                  OVER (PARTITION BY gate_name) AS first_failure
    FROM measured
)
SELECT rule_id, gate_name, if(rule_id > first_failure, NULL, found) AS actual,
       CASE WHEN rule_id > first_failure THEN 'skipped' WHEN rule_id = first_failure THEN 'failed'
            ELSE 'passed' END AS outcome
FROM ordered
