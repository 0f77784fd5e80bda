SELECT 'fact_employees' AS table_name, count(*) AS row_count,
       count(DISTINCT nullif(soc_code, '')) AS soc_codes, count(DISTINCT nullif(region, '')) AS regions
FROM employees
UNION ALL
SELECT 'fact_market_vacancies', count(*), count(DISTINCT nullif(soc_code, '')), count(DISTINCT nullif(region, ''))
FROM job_postings
UNION ALL
SELECT 'dim_salary_benchmark', count(*), count(DISTINCT nullif(soc_code, '')), count(DISTINCT nullif(region, ''))
FROM salary_benchmarks
UNION ALL
SELECT 'dim_labor_supply', count(*), count(DISTINCT nullif(soc_code, '')), count(DISTINCT nullif(region, ''))
FROM labour_supply
UNION ALL SELECT 'dim_soc_taxonomy', count(*), count(DISTINCT nullif(soc_code, '')), NULL FROM occupations
UNION ALL SELECT 'dim_regions', count(*), NULL, count(DISTINCT nullif(region, '')) FROM region_factors
UNION ALL SELECT 'dim_extracted_skills', count(*), count(DISTINCT nullif(soc_code, '')), NULL FROM job_descriptions
