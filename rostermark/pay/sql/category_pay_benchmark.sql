SELECT category, count(*) AS group_count,
       round(avg(avg_internal_salary))::BIGINT AS avg_internal,
       round(avg(benchmark_median_salary))::BIGINT AS avg_benchmark_median,
       round(avg(salary_difference))::BIGINT AS avg_difference,
       round(avg(round(10 * salary_gap_percentage))) / 10 AS avg_gap_pct
FROM {{salary_gap_view}}
GROUP BY category
