-- Head count and salary total per role and region, beside the market's benchmark row.
SELECT *
FROM (SELECT soc_code, job_title, region, count(*) AS employee_count, count(salary) AS n, sum(salary) AS total
      FROM employees GROUP BY ALL)
JOIN salary_benchmarks USING (soc_code, region)
