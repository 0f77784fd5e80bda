SELECT CASE grouping(department, job_title) WHEN 0 THEN 'role' WHEN 1 THEN 'department' ELSE 'total' END AS level,
       department, job_title, count(*) AS employee_count,
       coalesce(avg(retiring), 0) AS retirement_risk_ratio, coalesce(avg(uncovered), 0) AS succession_gap_ratio
FROM {{flagged_staff}}
GROUP BY ROLLUP (department, job_title)
