SELECT job_id, origin, title, created, company, region, soc_code, salary_min::DOUBLE AS salary_min,
       salary_max::DOUBLE AS salary_max, fetched_at, count(*) OVER (PARTITION BY job_id) AS times_seen
FROM (SELECT *, 'flat' AS origin FROM job_postings
      UNION ALL BY NAME
      SELECT *, 'pages' AS origin FROM {{page_adverts}})
WHERE job_id <> ''
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC, origin, page_id DESC, position DESC) = 1
