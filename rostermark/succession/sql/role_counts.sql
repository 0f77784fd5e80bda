-- Per role: all staff, those near retirement, and those who lack a successor.
SELECT soc_code, job_title, count(*) AS staff, count(*) FILTER (age >= 55) AS retiring,
       count(*) FILTER (age >= 50 AND succession_readiness = 'No Successor') AS uncovered
FROM employees
GROUP BY ALL
