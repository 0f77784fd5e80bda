SELECT soc_code, soc_title,
       CASE WHEN is_corporate THEN 'Corporate'
            WHEN soc_code LIKE '213%' OR soc_code = '3131' THEN 'Tech'
            WHEN soc_code LIKE '212%' OR soc_code IN ('3112', '8124') THEN 'Green Energy'
            ELSE 'Healthcare' END AS category
FROM occupations
