WITH curves AS (
    SELECT *, lead(wind_speed) OVER turbine AS next_speed, lead(power_kw) OVER turbine AS next_kw
    FROM turbine_curves WHERE isfinite(wind_speed) AND isfinite(power_kw)
    WINDOW turbine AS (PARTITION BY turbine_id ORDER BY wind_speed)
),
samples AS (
    SELECT site_id, turbine_id, rated,
           speed * pow(hub_height_m / 100, log10(speed / speed_10m)) AS hub
    FROM site_points JOIN weather USING (lat, lon)
    JOIN (SELECT turbine_id, max(power_kw) AS rated FROM curves GROUP BY ALL) USING (turbine_id)
    WHERE speed > 0 AND speed_10m > 0 AND isfinite(hub_height_m) AND hub_height_m > 0
),
powers AS (
    SELECT site_id, rated, hub,
           coalesce(if(hub = wind_speed, power_kw,
               power_kw + (next_kw - power_kw) * (hub - wind_speed) / (next_speed - wind_speed)),
               0) AS kw
    FROM samples s ASOF LEFT JOIN curves c ON s.turbine_id = c.turbine_id AND hub >= wind_speed
)
SELECT site_id, count(hub) AS sample_count, avg(hub) AS mean_hub_speed, avg(kw) AS mean_power_kw,
       if(max(rated) > 0, avg(kw) / max(rated), NULL) AS capacity_factor,
       avg(kw) * 8.766 AS annual_mwh
FROM wind_sites LEFT JOIN powers USING (site_id)
GROUP BY ALL
