SELECT DISTINCT 'country' AS kind, country AS value, country AS label FROM conformed WHERE country IS NOT NULL
UNION ALL
SELECT 'service' AS kind, value,
       array_to_string(list_transform(string_split(lower(replace(replace(value, '/', ''), '.php', '')), ' '),
                                      lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS label
FROM (SELECT DISTINCT request AS value FROM conformed)
