-- Stays, mean positive length of stay and zero-night stays per tariff year and case group.
SELECT anseqta, ghm, CAST(count(*) AS BIGINT) AS n,
       avg(duree) FILTER (WHERE duree > 0) AS dms,
       CAST(count(*) FILTER (WHERE duree = 0) AS BIGINT) AS n0
FROM (SELECT DISTINCT * FROM rsa)
GROUP BY anseqta, ghm
ORDER BY n DESC, anseqta, ghm
