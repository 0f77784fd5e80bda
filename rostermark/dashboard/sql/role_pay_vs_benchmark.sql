SELECT soc_title, count(employee_id) AS employee_count, avg(salary) AS avg_salary_internal,
       avg(median_salary) AS avg_salary_benchmark, avg(salary) < avg(median_salary) AS below_parity
FROM (SELECT DISTINCT soc_title FROM occupations) LEFT JOIN {{star_rows}} USING (soc_title)
GROUP BY soc_title
