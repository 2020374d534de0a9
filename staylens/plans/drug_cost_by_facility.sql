-- Drug lines, net quantity, priced amount and unpriced lines per facility and drug code.
SELECT finess, ucd, CAST(count(*) AS BIGINT) AS n_lignes, CAST(sum(quantite) AS BIGINT) AS quantite,
       CAST(round(coalesce(sum(quantite * CAST(prix_unitaire AS DECIMAL(22,10))) FILTER (WHERE prix_unitaire IS NOT NULL), 0), 2) AS DECIMAL(24,2)) AS montant,
       CAST(count(*) FILTER (WHERE prix_unitaire IS NULL) AS BIGINT) AS n_sans_prix
FROM med
GROUP BY finess, ucd
