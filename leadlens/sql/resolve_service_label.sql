WITH labelled AS (
  SELECT DISTINCT request,
         array_to_string(list_transform(string_split(lower(replace(replace(request, '/', ''), '.php', '')), ' '),
                                        lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS label
  FROM conformed
)
SELECT 'Threatwatch' AS label, min(request) AS path FROM labelled WHERE label = 'Threatwatch' HAVING count(*) > 0
