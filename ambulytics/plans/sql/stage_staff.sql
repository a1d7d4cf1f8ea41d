-- The staff roster, unchanged.
SELECT staff_id, hospital_id, staff_name, role, department, shift, active_flag FROM staff
