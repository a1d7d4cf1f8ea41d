-- Date dimension: one row per date with a valid incident.
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
       dayname(d) AS day_of_week, CAST(month(d) AS INTEGER) AS month_number, monthname(d) AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter_number, CAST(year(d) AS INTEGER) AS year_number
FROM (SELECT DISTINCT full_date AS d FROM valid)
