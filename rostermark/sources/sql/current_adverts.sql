-- Each advert from its latest fetch, with its date, pay, named employer and set of skills.
SELECT *,
       CASE WHEN salary_min > 0 AND salary_min <= salary_max THEN (salary_min::HUGEINT + salary_max) / 2 END AS pay,
       nullif(nullif(lower(trim(company, ' ')), ''), 'confidential') AS employer,
       list_distinct([trim(s, ' ') FOR s IN string_split(lower(coalesce(skills_required, '')), ';')
                      IF trim(s, ' ') <> '']) AS skill_set
FROM {{dated_postings}}
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC) = 1
