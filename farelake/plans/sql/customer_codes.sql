SELECT if(fk_contact IS NULL, -1, row_number() OVER (ORDER BY fk_contact NULLS LAST) - 1) AS code,
    fk_contact,
    'Cliente_' || code AS label
FROM (SELECT DISTINCT fk_contact FROM purchases)
