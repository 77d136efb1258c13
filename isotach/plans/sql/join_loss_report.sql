SELECT time0::DATE AS obs_date, var_name, count(*) AS cell_count,
       count(*) FILTER (len(names) = 8) AS complete_count,
       count(*) FILTER (NOT list_contains(names, var_name)) AS lacking_count,
       count(*) FILTER (NOT list_contains(names, var_name) AND len(names) = 7) AS only_lacking_count
FROM (SELECT time0, lat, lon, list(DISTINCT var_name) AS names FROM usable GROUP BY ALL), variables
GROUP BY ALL
