WITH members (column_name, member) AS (
    SELECT 'soc_code', soc_code FROM occupations UNION ALL SELECT 'region', region FROM region_factors
), forms AS (
    SELECT spelling, if(lower(trim(spelling, ' ')) = 'uk', 'united kingdom',
                        regexp_replace(ltrim(lower(trim(spelling, ' ')), '0'), '\.0+$', '')) AS form
    FROM (SELECT member AS spelling FROM members UNION SELECT orphan_value FROM {{orphan_keys}})
)
SELECT o.*, (SELECT if(count(*) = 1, min(member), NULL) FROM members m JOIN forms mf ON mf.spelling = member
             WHERE m.column_name = o.column_name AND mf.form = forms.form) AS suggested_value
FROM {{orphan_keys}} o LEFT JOIN forms ON spelling = orphan_value
