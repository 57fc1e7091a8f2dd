-- Subfolders and advisory files per year folder.
SELECT y.entry_name AS year_folder,
    (SELECT count(*) FROM tree_entries d WHERE d.parent_path = y.entry_name AND d.entry_type = 'dir') AS n_subdirs,
    (SELECT count(*) FROM (${file_manifest}) m WHERE m.year_folder = y.entry_name) AS n_files
FROM root_entries y
WHERE y.entry_type = 'dir' AND y.entry_name NOT IN ('.github', 'assets')
