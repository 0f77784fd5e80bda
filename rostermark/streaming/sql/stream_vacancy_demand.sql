SELECT posted_on - (isodow(posted_on) - 1)::INTEGER AS week_start, soc_code, region, count(*) AS postings_count,
       round(avg(salary_min))::BIGINT AS avg_market_min_salary, round(avg(salary_max))::BIGINT AS avg_market_max_salary
FROM {{dated_postings}} SEMI JOIN occupations USING (soc_code)
WHERE region <> 'United Kingdom'
GROUP BY ALL
