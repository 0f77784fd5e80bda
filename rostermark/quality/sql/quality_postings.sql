WITH failures AS (
    SELECT (count(*) = 0)::BIGINT AS has_rows,
           (count(salary_min) = 0)::BIGINT AS salary_min_present,
           (count(salary_max) = 0)::BIGINT AS salary_max_present,
           count(*) - count(o.soc_code) AS soc_code_known,
           count(*) - count(r.region) AS region_known
    FROM job_postings LEFT JOIN occupations o USING (soc_code) LEFT JOIN region_factors r USING (region)
)
SELECT *, failing_count = 0 AS passed FROM (UNPIVOT failures ON COLUMNS(*) INTO NAME check_name VALUE failing_count)
