-- The advisory files of each subfolder, empty ones included.
SELECT d.entry_path AS subdir_path, d.parent_path AS year_folder,
    coalesce(list(f.entry_name ORDER BY f.entry_name) FILTER (f.entry_name IS NOT NULL), []) AS file_names,
    count(f.entry_name) AS n_files, coalesce(sum(f.size_bytes), 0)::BIGINT AS total_bytes
FROM root_entries y
JOIN tree_entries d ON d.parent_path = y.entry_name AND d.entry_type = 'dir'
LEFT JOIN tree_entries f ON f.parent_path = d.entry_path AND f.entry_type = 'file' AND f.entry_name LIKE 'CVE-%.json'
WHERE y.entry_type = 'dir' AND y.entry_name NOT IN ('.github', 'assets')
GROUP BY ALL
