WITH fixed AS (
    SELECT unnest(['UML', 'HTML', 'CSS', 'UI', 'UX', 'AWS', 'PLC', 'MATLAB', 'ASPEN', 'FEA', 'HVAC', 'HV', 'CAD',
                   'SCADA', 'MRI', 'CPR', 'NMC', 'SQL', 'IT', 'ITIL', 'CDM', 'APIs', 'TOGAF', 'CI', 'CD',
                   'WordPress', 'AutoCAD', 'SolidWorks']) AS spelling
), words AS (
    SELECT term_id, term, word_at, word, if(contains(word, '-'), '-', '/') AS joint
    FROM skill_terms, unnest(string_split(term, ' ')) WITH ORDINALITY AS w (word, word_at)
), spelled AS (
    SELECT term_id, term, word_at, piece_at,
           CASE WHEN piece_at > 1 THEN joint WHEN word_at > 1 THEN ' ' ELSE '' END
           || coalesce(spelling, upper(left(piece, 1)) || lower(substr(piece, 2))) AS shown
    FROM (SELECT * FROM words, unnest(string_split(word, joint)) WITH ORDINALITY AS p (piece, piece_at))
    LEFT JOIN fixed ON lower(spelling) = lower(piece)
)
SELECT term_id, term, string_agg(shown, '' ORDER BY word_at, piece_at) AS display_name
FROM spelled
GROUP BY ALL
