-- uses: discover_module_files
SELECT code, year, vermast, veralt, path AS filename
FROM discover_module_files
WHERE module = 'ALL'
QUALIFY rank() OVER (PARTITION BY code, year ORDER BY upper(vermast) DESC, upper(veralt) DESC) = 1
