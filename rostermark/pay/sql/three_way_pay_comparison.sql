WITH inside AS (
    SELECT soc_code, region, count(*) AS staff, median(salary::DOUBLE) AS internal_median
    FROM {{distinct_staff}} WHERE salary > 0 GROUP BY ALL
), outside AS (
    SELECT soc_code, region, count(*) AS adverts, median(pay) AS advertised_median
    FROM {{current_adverts}} WHERE pay IS NOT NULL GROUP BY ALL
)
SELECT soc_code, region, coalesce(staff, 0) AS staff_count, coalesce(adverts, 0) AS advert_count,
       internal_median, advertised_median, median_salary AS benchmark_median
FROM inside FULL JOIN outside USING (soc_code, region) FULL JOIN salary_benchmarks USING (soc_code, region)
WHERE soc_code IS NOT NULL AND region IS NOT NULL
