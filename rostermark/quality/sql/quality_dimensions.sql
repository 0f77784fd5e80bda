WITH failures (check_name, failing_count) AS (
    SELECT 'soc_code_unique', count(*) FROM (SELECT 1 FROM occupations GROUP BY soc_code HAVING count(*) > 1)
    UNION ALL SELECT 'category_valid', count(*) FROM {{build_soc_taxonomy}}
              WHERE category NOT IN ('Tech', 'Green Energy', 'Healthcare', 'Corporate')
    UNION ALL SELECT 'median_not_null', count(*) FROM salary_benchmarks WHERE median_salary IS NULL
    UNION ALL SELECT 'median_positive', count(*) FROM salary_benchmarks WHERE coalesce(median_salary, 0) <= 0
    UNION ALL SELECT 'hourly_positive', count(*) FROM salary_benchmarks WHERE coalesce(hourly_median, 0) <= 0
    UNION ALL SELECT 'employed_not_null', count(*) FROM labour_supply WHERE employed_count IS NULL
    UNION ALL SELECT 'employed_positive', count(*) FROM labour_supply WHERE coalesce(employed_count, 0) <= 0
    UNION ALL SELECT 'national_region_present', 1 - count(*) FROM region_factors WHERE region = 'United Kingdom'
    UNION ALL SELECT 'region_count', (count(*) < 9)::BIGINT FROM region_factors
)
SELECT *, failing_count = 0 AS passed FROM failures
