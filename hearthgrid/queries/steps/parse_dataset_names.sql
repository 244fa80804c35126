SELECT filename, part[1] AS code, part[2]::INT AS year, part[3] AS survname, part[4] AS vermast,
       part[6] AS veralt, part[9][:-5] AS module, array_to_string(part[:8], '_') || '_' AS stem
FROM (SELECT DISTINCT filename, string_split(filename, '_') AS part FROM persons)
