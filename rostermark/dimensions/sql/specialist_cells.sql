-- Every specialist occupation in every region.
SELECT occupations.*, category, unnest((SELECT list(region_factors) FROM region_factors), recursive := true)
FROM occupations JOIN {{build_soc_taxonomy}} USING (soc_code)
WHERE NOT is_corporate
