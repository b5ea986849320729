-- Means of the warm readings per country.
SELECT cca3, count(*) AS readings, avg(temperature) AS mean_temperature,
    avg(humidity) AS mean_humidity
FROM device_readings
WHERE temperature > 25
GROUP BY cca3
