SELECT region, CASE WHEN region IN ('Scotland', 'Wales') THEN region ELSE 'England' END AS country
FROM region_factors
