-- Drug lines of stays present in rsa, repeats kept.
SELECT m.* FROM med m
WHERE EXISTS (SELECT 1 FROM rsa r WHERE r.finess = m.finess AND r.cle_rsa = m.cle_rsa)
