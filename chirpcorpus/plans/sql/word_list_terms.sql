-- Distinct (list_name, term) pairs: each word-list line split on any run of
-- Unicode white space, empty pieces dropped, terms kept exactly.
SELECT DISTINCT list_name, term
FROM (
    SELECT list_name,
           unnest(regexp_split_to_array(
               line,
               '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'
           )) AS term
    FROM word_lines
)
WHERE term <> ''
