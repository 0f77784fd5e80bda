SELECT job_id, left(coalesce(description, ''), 450) AS description, posted_on AS created_date,
       concat_ws(';',
           if(length(job_id) BETWEEN 1 AND 20, NULL, 'job_id'),
           if(length(title) BETWEEN 1 AND 150, NULL, 'title'),
           if(created <> '' AND posted_on IS NULL, 'created', NULL),
           if(length(company) > 100, 'company', NULL),
           if(length(region) BETWEEN 1 AND 50, NULL, 'region'),
           if(length(soc_code) BETWEEN 1 AND 10 AND soc_title IS NOT NULL, NULL, 'soc_code'),
           if(salary_min NOT BETWEEN -9999999999 AND 9999999999, 'salary_min', NULL),
           if(salary_max NOT BETWEEN -9999999999 AND 9999999999, 'salary_max', NULL),
           if(length(category) BETWEEN 1 AND 50, NULL, 'category'),
           if(length(skills_required) > 500, 'skills_required', NULL),
           if(length(source) BETWEEN 1 AND 20, NULL, 'source')) AS violations,
       violations = '' AS accepted
FROM {{current_adverts}} LEFT JOIN occupations USING (soc_code)
