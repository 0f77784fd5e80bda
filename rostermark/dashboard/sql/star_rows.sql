-- The rows of roster, pay benchmarks and postings in one list, each with its occupation's title and category.
SELECT *
FROM (SELECT soc_code, region, employee_id, salary, retiring, uncovered FROM {{flagged_staff}}
      UNION ALL BY NAME SELECT soc_code, region, median_salary FROM salary_benchmarks
      UNION ALL BY NAME SELECT soc_code, region, job_id FROM job_postings)
LEFT JOIN {{build_soc_taxonomy}} USING (soc_code)
