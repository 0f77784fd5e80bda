SELECT count(*) AS employee_count, avg(salary) AS avg_salary_internal,
       count(*) FILTER (age >= 55) AS retirement_risk_count,
       count(*) FILTER (age >= 50) AS staff_50_plus,
       count(*) FILTER (age >= 50 AND succession_readiness = 'No Successor') AS no_successor_count,
       retirement_risk_count / greatest(employee_count, 1) AS retirement_risk_ratio,
       no_successor_count / greatest(staff_50_plus, 1) AS succession_gap_ratio
FROM employees
