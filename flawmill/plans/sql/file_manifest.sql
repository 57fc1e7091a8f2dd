-- The advisory files directly inside the subfolders of year folders.
SELECT f.entry_path AS file_path, y.entry_name AS year_folder, d.entry_name AS subdir, f.entry_name AS file_name,
    f.download_url
FROM root_entries y
JOIN tree_entries d ON d.parent_path = y.entry_name AND d.entry_type = 'dir'
JOIN tree_entries f ON f.parent_path = d.entry_path AND f.entry_type = 'file' AND f.entry_name LIKE 'CVE-%.json'
WHERE y.entry_type = 'dir' AND y.entry_name NOT IN ('.github', 'assets')
