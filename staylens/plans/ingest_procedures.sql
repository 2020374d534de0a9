-- Procedure rows of stays present in rsa with a well-formed code, repeats kept.
SELECT a.* FROM actes a
WHERE EXISTS (SELECT 1 FROM rsa r WHERE r.finess = a.finess AND r.cle_rsa = a.cle_rsa)
  AND regexp_full_match(a.cdccam, '[A-Z]{4}[0-9]{3}')
