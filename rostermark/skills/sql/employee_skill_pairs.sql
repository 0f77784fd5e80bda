SELECT DISTINCT employee_id, trim(piece, ' ') AS skill
FROM (SELECT employee_id, unnest(string_split(skills, ';')) AS piece FROM employees)
WHERE piece <> ''
