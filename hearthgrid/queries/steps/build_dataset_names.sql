-- uses: discover_module_files
SELECT path, dataset AS households, dataset || '_H3' AS cells, dataset || '_LOC' AS shapes,
       code || '_weather' AS weather, stem || 'SPAT.dta' AS spatial_file
FROM discover_module_files
