-- The executive's hospitals: state exactly 'CA'.
SELECT hospital_id, hospital_name, city, state, region, beds, trauma_level FROM hospitals WHERE state = 'CA'
