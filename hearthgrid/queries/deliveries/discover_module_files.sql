SELECT path, regexp_extract(path, '^(.*)/', 1) AS folder, part[1] AS code, part[2]::INT AS year,
       part[3] AS survname, part[4] AS vermast, part[6] AS veralt, part[9][:-5] AS module,
       array_to_string(part[:8], '_') || '_' AS stem, part[1] || '_' || part[2]::INT AS dataset,
       octet_length(content) AS size_bytes
FROM (SELECT *, string_split(path, '/')[-1] AS name, string_split(name, '_') AS part
      FROM module_files)
WHERE regexp_full_match(name, '[A-Z]{3}_[0-9]{4}_[^_]+_[^_]+_M_[^_]+_A_GMD_[^_]+\.dta')
