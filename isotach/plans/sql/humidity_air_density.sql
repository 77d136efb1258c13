WITH checked AS (
    SELECT ts, lat, lon, speed, if(temp BETWEEN 170 AND 340, temp, NULL) AS t,
           if(dew BETWEEN 170 AND 340, dew, NULL) AS d,
           if(pressure BETWEEN 85000 AND 110000, pressure, NULL) AS p,
           610.94 * exp(17.625 * (t - 273.15) / (t - 273.15 + 243.04)) AS saturated,
           610.94 * exp(17.625 * (d - 273.15) / (d - 273.15 + 243.04)) AS vapour
    FROM weather
)
SELECT ts, lat, lon,
       if(vapour / saturated > 1, 100, 100 * vapour / saturated) AS relative_humidity,
       (p - 0.378 * vapour) / (287.05 * t) AS air_density,
       0.5 * air_density * pow(speed, 3) AS power_density
FROM checked
