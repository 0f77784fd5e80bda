WITH settings AS (
    SELECT region, unnest((SELECT list_append(list(DISTINCT category), 'All') FROM {{build_soc_taxonomy}})) AS category
    FROM (SELECT region FROM region_factors UNION SELECT 'All')
)
SELECT s.region, s.category, count(employee_id) AS employee_count, nullif(count(job_id), 0) AS market_vacancy_count,
       avg(salary) AS avg_salary_internal, avg(median_salary) AS avg_salary_benchmark,
       avg(salary) - avg(median_salary) AS salary_gap,
       coalesce(salary_gap / nullif(avg(median_salary), 0), 0) AS salary_gap_ratio,
       coalesce(avg(retiring), 0) AS retirement_risk_ratio, coalesce(avg(uncovered), 0) AS succession_gap_ratio
FROM settings s LEFT JOIN {{star_rows}} r ON s.region IN (r.region, 'All') AND s.category IN (r.category, 'All')
GROUP BY s.region, s.category
