-- Stays whose discharge year and month are not one of 202301..202312.
SELECT DISTINCT finess, cle_rsa, ansor, moissor, annee, mois
FROM rsa
WHERE ansor IS NULL OR moissor IS NULL
   OR (ansor || moissor) NOT IN ('202301', '202302', '202303', '202304', '202305', '202306',
                                 '202307', '202308', '202309', '202310', '202311', '202312')
