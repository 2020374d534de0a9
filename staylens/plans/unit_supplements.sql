-- Supplement days by authorisation type (first two characters) and supplement kind.
SELECT substr(typaut1, 1, 2) AS typaut, natsupp1, CAST(coalesce(sum(nbsupp1), 0) AS BIGINT) AS n
FROM rsa_um
WHERE substr(typaut1, 1, 2) IN ('01', '02', '03', '04', '06', '13', '14', '16', '18')
GROUP BY 1, 2
