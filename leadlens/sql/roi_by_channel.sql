SELECT p.marketing_source,
       array_to_string(list_transform(string_split(lower(replace(p.marketing_source, '_', ' ')), ' '),
                                      lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS channel,
       (CAST(coalesce(sum(c.revenue), 0) AS DOUBLE) - p.spend) / p.spend * 100 AS roi
FROM paid p LEFT JOIN cur c ON c.marketing_source = p.marketing_source
GROUP BY p.marketing_source, p.spend
