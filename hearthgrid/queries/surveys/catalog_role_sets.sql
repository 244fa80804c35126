SELECT role, name, row_number() OVER (PARTITION BY role ORDER BY pos)::INT AS ordinal,
       CASE type WHEN 'numeric' THEN 'double' WHEN 'character' THEN 'string'
                 WHEN 'Date' THEN 'date' ELSE 'int' END AS storage,
       label
FROM (
  SELECT *, unnest([
    if(weather = 1, 'weather', NULL), if(interact = 1, 'interact', NULL), if(hh = 1, 'hh', NULL),
    if(ind = 1, 'ind', NULL), if(firm = 1, 'firm', NULL), if(area = 1, 'area', NULL),
    if(fe = 1, 'fe', NULL), if(weight = 1, 'weight', NULL), if(outcome <> '', 'outcome', NULL),
    'type_' || type]) AS role
  FROM variable_catalog
)
WHERE role IS NOT NULL
