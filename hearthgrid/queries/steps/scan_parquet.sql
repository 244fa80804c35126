FROM weather_monthly
