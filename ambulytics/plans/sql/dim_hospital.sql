-- Hospital dimension: every hospitals row keyed in code-point order of hospital_id.
SELECT CAST(row_number() OVER (ORDER BY hospital_id) AS INTEGER) AS hospital_key,
       hospital_id, hospital_name, city, state, region, beds, trauma_level
FROM hospitals
