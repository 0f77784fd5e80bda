SELECT department, count(*) AS employee_count, avg(age) AS avg_age, coalesce(avg(uncovered), 0) AS succession_gap_ratio
FROM {{flagged_staff}}
GROUP BY department
