-- Procedure rows per code as delivered, with the code's label when known.
WITH c AS (SELECT cdccam, CAST(count(*) AS BIGINT) AS n FROM actes GROUP BY cdccam)
SELECT c.cdccam, c.n, l.libelle, l.regroupement
FROM c LEFT JOIN ccam_labels l ON c.cdccam = l.code
ORDER BY c.n DESC, c.cdccam
