-- Supplement rates, missing rates 0.00, no cgeo.
WITH r AS (
  SELECT anseqta, CAST(coalesce(nn1, 0) AS DECIMAL(12,2)) AS nn1, CAST(coalesce(nn2, 0) AS DECIMAL(12,2)) AS nn2,
         CAST(coalesce(nn3, 0) AS DECIMAL(12,2)) AS nn3, CAST(coalesce(rea, 0) AS DECIMAL(12,2)) AS rea
  FROM tarifs_supp
)
SELECT * FROM r
