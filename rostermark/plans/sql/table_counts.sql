SELECT 'employees' AS table_name, count(*) AS row_count FROM employees
UNION ALL SELECT 'roster_lines', count(*) FROM roster_lines
UNION ALL SELECT 'job_descriptions', count(*) FROM job_descriptions
UNION ALL SELECT 'job_postings', count(*) FROM job_postings
UNION ALL SELECT 'posting_pages', count(*) FROM posting_pages
UNION ALL SELECT 'wage_responses', count(*) FROM wage_responses
UNION ALL SELECT 'leavers', count(*) FROM leavers
UNION ALL SELECT 'occupations', count(*) FROM occupations
UNION ALL SELECT 'region_factors', count(*) FROM region_factors
UNION ALL SELECT 'skill_terms', count(*) FROM skill_terms
UNION ALL SELECT 'salary_benchmarks', count(*) FROM salary_benchmarks
UNION ALL SELECT 'vacancy_benchmarks', count(*) FROM vacancy_benchmarks
UNION ALL SELECT 'labour_supply', count(*) FROM labour_supply
