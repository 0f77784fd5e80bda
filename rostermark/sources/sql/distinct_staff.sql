-- Each employee once, with their set of skills.
SELECT *,
       list_distinct([trim(s, ' ') FOR s IN string_split(lower(coalesce(skills, '')), ';')
                      IF trim(s, ' ') <> '']) AS skill_set
FROM (SELECT DISTINCT * FROM employees)
