SELECT DISTINCT job_id, fetched_at, soc_code, region, salary_min, staff_count,
       total / staff_count AS avg_internal_salary
FROM job_postings
JOIN (SELECT soc_code, region, count(*) AS staff_count, sum(salary) AS total
      FROM {{distinct_staff}} WHERE salary > 0 GROUP BY ALL) USING (soc_code, region)
WHERE 100 * salary_min::HUGEINT * staff_count > 115 * total
