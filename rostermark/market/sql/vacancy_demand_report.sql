SELECT *
FROM {{build_soc_taxonomy}}
JOIN (SELECT soc_code, region, count(*) AS active_postings_count,
             round(avg(salary_min))::BIGINT AS avg_market_min_salary,
             round(avg(salary_max))::BIGINT AS avg_market_max_salary
      FROM job_postings WHERE region <> 'United Kingdom' GROUP BY ALL) USING (soc_code)
