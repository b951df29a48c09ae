SELECT date, precipitation_mm, temperature_c FROM weather_days
