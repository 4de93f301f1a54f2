SELECT employee_id::VARCHAR AS employee_id, employee_name AS display_name, job_title AS role,
       true AS active
FROM newest_employees
