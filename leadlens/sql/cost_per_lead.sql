SELECT p.marketing_source,
       array_to_string(list_transform(string_split(lower(replace(p.marketing_source, '_', ' ')), ' '),
                                      lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS channel,
       CASE WHEN count(c.seq) > 0 THEN CAST(p.spend AS DOUBLE) / count(c.seq) ELSE 0.0 END AS cpl,
       count(c.seq) AS leads
FROM paid p LEFT JOIN cur c ON c.marketing_source = p.marketing_source
GROUP BY p.marketing_source, p.spend
