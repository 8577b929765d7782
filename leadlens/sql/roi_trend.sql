WITH m AS (
  SELECT strftime(ts, '%Y-%m') AS month, marketing_source, CAST(sum(revenue) AS BIGINT) AS revenue, count(*) AS leads
  FROM cur WHERE marketing_source IN (SELECT marketing_source FROM paid) GROUP BY 1, 2
)
SELECT month, marketing_source,
       array_to_string(list_transform(string_split(lower(replace(marketing_source, '_', ' ')), ' '),
                                      lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS channel,
       revenue, leads,
       CAST(printf('%.1f', (CAST(revenue AS DOUBLE) - leads * 50) / (leads * 50) * 100) AS DOUBLE) AS roi
FROM m WHERE (SELECT count(*) FROM cur) >= 10
