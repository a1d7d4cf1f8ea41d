-- The hospital feed, unchanged.
SELECT hospital_id, hospital_name, city, state, region, beds, trauma_level FROM hospitals
