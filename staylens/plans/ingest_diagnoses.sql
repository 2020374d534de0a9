-- Positioned diagnoses: dp at 1, dr at 2, das at 5; blanks dropped; once per position.
WITH s AS (SELECT DISTINCT finess, cle_rsa, dp, dr FROM rsa)
SELECT DISTINCT * FROM (
  SELECT finess, cle_rsa, 1 AS position, dp AS diag FROM s WHERE dp IS NOT NULL AND dp <> ''
  UNION ALL SELECT finess, cle_rsa, 2, dr FROM s WHERE dr IS NOT NULL AND dr <> ''
  UNION ALL SELECT d.finess, d.cle_rsa, 5, d.diag FROM das d
  WHERE d.diag IS NOT NULL AND d.diag <> ''
    AND EXISTS (SELECT 1 FROM s WHERE s.finess = d.finess AND s.cle_rsa = d.cle_rsa)
)
