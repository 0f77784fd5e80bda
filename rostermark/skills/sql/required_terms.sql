-- The terms that any description of an occupation holds.
SELECT DISTINCT soc_code, term, display_name
FROM {{description_phrases}} JOIN {{skill_display_names}} ON phrase = term
