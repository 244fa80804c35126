-- uses: discover_module_files
SELECT *, coalesce(size_bytes < 524288000, false) AS within_limit FROM discover_module_files
