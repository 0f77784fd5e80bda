SELECT 'employees' AS table_name, employee_id AS key_value, count(*) AS row_count,
       count(DISTINCT e) AS distinct_versions
FROM employees e GROUP BY employee_id HAVING count(*) > 1
UNION ALL
SELECT 'job_postings', job_id, count(*), count(DISTINCT p)
FROM (SELECT * EXCLUDE (fetched_at) FROM job_postings) p GROUP BY job_id HAVING count(*) > 1
