-- Unit passages of stays present in rsa, exact copies once.
SELECT DISTINCT u.* FROM rsa_um u
WHERE EXISTS (SELECT 1 FROM rsa r WHERE r.finess = u.finess AND r.cle_rsa = u.cle_rsa)
