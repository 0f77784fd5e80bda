WITH taxonomy AS (
    SELECT length(soc_code) BETWEEN 1 AND 10 AND length(soc_title) BETWEEN 1 AND 150 AS fits, soc_code FROM occupations
), published AS (
    SELECT 'dim_salary_benchmark' AS table_name, * FROM salary_benchmarks
    UNION ALL BY NAME SELECT 'dim_labor_supply' AS table_name, * FROM labour_supply
), verdicts (table_name, fits) AS (
    SELECT 'dim_soc_taxonomy', fits FROM taxonomy
    UNION ALL
    SELECT table_name,
           length(soc_code) BETWEEN 1 AND 10 AND length(region) BETWEEN 1 AND 50
           AND coalesce(length(soc_title), 0) <= 150 AND coalesce(length(category), 0) <= 50
           AND greatest(0, abs(median_salary), abs(mean_salary), abs(employed_count), abs(unemployed_count),
                        abs(annual_grad_supply)) <= 9999999999
    FROM published
    UNION ALL
    SELECT 'dim_extracted_skills',
           coalesce(length(job_title) BETWEEN 1 AND 100 AND length(soc_code) BETWEEN 1 AND 10, false)
           AND length(extracted_skills) <= 500 AND length(ltrim(jd_id::VARCHAR, '-')) <= 18
    FROM {{extract_role_skills}}
    UNION ALL
    SELECT 'fact_employees', accepted AND fits
    FROM {{conform_employees}} JOIN {{distinct_staff}} USING (employee_id) LEFT JOIN taxonomy USING (soc_code)
    UNION ALL
    SELECT 'fact_market_vacancies', accepted AND fits AND coalesce(length(whole.description), 0) <= 4000
    FROM {{conform_postings}} JOIN {{current_adverts}} AS whole USING (job_id) LEFT JOIN taxonomy USING (soc_code)
    UNION ALL
    SELECT unnest(['dim_soc_taxonomy', 'dim_salary_benchmark', 'dim_labor_supply', 'dim_extracted_skills',
                   'fact_employees', 'fact_market_vacancies']), NULL
)
SELECT table_name, count(*) FILTER (fits) AS inserted_rows, count(*) FILTER (NOT fits) AS refused_rows
FROM verdicts
GROUP BY table_name
