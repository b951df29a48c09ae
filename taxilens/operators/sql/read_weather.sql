SELECT time, CAST(precipitation_sum AS DOUBLE) AS precipitation_mm,
       CAST(temperature_2m_mean AS DOUBLE) AS temperature_c
FROM weather_daily
