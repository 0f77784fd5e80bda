SELECT fetch_day, source, count(*) AS row_count,
       count(*) - count(o.soc_code) AS unknown_soc, count(*) - count(r.region) AS unknown_region,
       count(*) FILTER (salary_min IS NULL AND salary_max IS NULL) AS no_salary,
       count(*) - count(posted_on) AS undated, count(*) FILTER (fetch_day - posted_on > 30) AS late
FROM {{dated_postings}} LEFT JOIN occupations o USING (soc_code) LEFT JOIN region_factors r USING (region)
GROUP BY ALL
