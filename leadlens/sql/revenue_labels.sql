SELECT country, revenue, '$' || format('{:,}', revenue) AS full_text,
       CASE WHEN revenue >= 1000 THEN '$' || printf('%.1f', revenue / 1000.0) || 'k' ELSE '$' || CAST(revenue AS VARCHAR) END AS compact_text
FROM (SELECT country, CAST(sum(revenue) AS BIGINT) AS revenue FROM cur WHERE country IS NOT NULL GROUP BY country)
