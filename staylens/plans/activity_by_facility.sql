-- Activity summary per facility and extract year: eleven counts over stays, copies counted once.
WITH s AS (SELECT DISTINCT * FROM rsa),
m AS (
  SELECT finess, annee,
    CAST(count(*) AS BIGINT) AS m1,
    CAST(count(*) FILTER (WHERE rsacmd = '90') AS BIGINT) AS m2,
    CAST(count(*) FILTER (WHERE typesej = 'B') AS BIGINT) AS m3,
    CAST(count(*) FILTER (WHERE noghs = '9999' AND rsacmd <> '90') AS BIGINT) AS m4,
    CAST(count(*) FILTER (WHERE rsacmd = '28') AS BIGINT) AS m5,
    CAST(coalesce(sum(nbseance) FILTER (WHERE rsacmd = '28'), 0) AS BIGINT) AS m6,
    CAST(count(*) FILTER (WHERE duree = 0 AND rsacmd <> '28' AND rsacmd <> '90') AS BIGINT) AS m7,
    CAST(count(*) FILTER (WHERE duree = 0 AND rsacmd <> '28' AND rsacmd <> '90'
                          AND rsacompx IN ('J', 'T')) AS BIGINT) AS m8,
    CAST(count(*) FILTER (WHERE duree > 0 AND rsacmd <> '90') AS BIGINT) AS m9,
    CAST(coalesce(sum(duree) FILTER (WHERE rsacmd <> '90'), 0) AS BIGINT) AS m10,
    CAST(count(*) FILTER (WHERE uhcd = 1) AS BIGINT) AS m11
  FROM s GROUP BY finess, annee
)
SELECT finess, annee, 1 AS num, 'Nb de RSA transmis' AS rubrique, m1 AS valeur FROM m
UNION ALL SELECT finess, annee, 2 AS num, 'Nb de RSA en CMD 90 (*)' AS rubrique, m2 AS valeur FROM m
UNION ALL SELECT finess, annee, 3 AS num, 'Nb de RSA prestation inter-établissement' AS rubrique, m3 AS valeur FROM m
UNION ALL SELECT finess, annee, 4 AS num, 'Nb de RSA en GHS 9999' AS rubrique, m4 AS valeur FROM m
UNION ALL SELECT finess, annee, 5 AS num, 'Nb de RSA séances' AS rubrique, m5 AS valeur FROM m
UNION ALL SELECT finess, annee, 6 AS num, 'Nb de séances' AS rubrique, m6 AS valeur FROM m
UNION ALL SELECT finess, annee, 7 AS num, 'Nb de RSA DS=0' AS rubrique, m7 AS valeur FROM m
UNION ALL SELECT finess, annee, 8 AS num, ' dont Nb de J ou T0' AS rubrique, m8 AS valeur FROM m
UNION ALL SELECT finess, annee, 9 AS num, 'Nb de RSA hors séjour sans nuitée' AS rubrique, m9 AS valeur FROM m
UNION ALL SELECT finess, annee, 10 AS num, 'Nb de journées hors séjour sans nuitée' AS rubrique, m10 AS valeur FROM m
UNION ALL SELECT finess, annee, 11 AS num, 'Nb de RSA en UHCD réaffecté' AS rubrique, m11 AS valeur FROM m
