-- uses: raw_list_items
SELECT kind, code, count(*) AS name_count, list_sort(list(name)) AS names
FROM (SELECT DISTINCT kind, code, name FROM raw_list_items WHERE code IS NOT NULL AND name IS NOT NULL)
GROUP BY kind, code HAVING count(*) >= 2
