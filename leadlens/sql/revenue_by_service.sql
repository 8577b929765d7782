SELECT s.request,
       coalesce(p.display_name,
                array_to_string(list_transform(string_split(lower(replace(replace(s.request, '/', ''), '.php', '')), ' '),
                                               lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')) AS service_name,
       s.revenue, s.deals
FROM (SELECT request, CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(converted_to_contract) AS BIGINT) AS deals
      FROM cur GROUP BY request) s
LEFT JOIN service_prices p ON s.request = p.request
