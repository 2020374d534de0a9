-- Stay rows of the December 2023 extracts of every facility, copies included.
SELECT * FROM rsa
WHERE annee = 2023 AND mois IN (12)
