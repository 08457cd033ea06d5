SELECT surrogate AS locationkey, id AS locationid, version, attributes[1] AS city,
       attributes[2] AS state, attributes[3] AS country, attributes[4] AS salesterritory,
       date_from, date_to
FROM versions WHERE dimension = 'dimlocation'
