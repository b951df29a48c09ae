SELECT time, precipitation_sum AS precipitation_mm, temperature_2m_mean AS temperature_c
FROM weather_parsed WHERE date IS NULL
