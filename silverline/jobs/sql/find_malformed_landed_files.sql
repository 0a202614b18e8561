-- Landed files whose body is not one complete JSON array of objects.
SELECT path, source_table, landed_at FROM landed_files WHERE NOT (CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true) ELSE false END)
