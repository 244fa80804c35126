-- uses: lookup_country_name
SELECT * REPLACE (if(code = 'CIV', 'Côte d''Ivoire', countryname) AS countryname)
FROM lookup_country_name
