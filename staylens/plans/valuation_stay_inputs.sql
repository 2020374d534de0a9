-- The stay columns valuation reads, one row per stay.
SELECT DISTINCT finess, cle_rsa, noghs, anseqta, nbsupnn1, nbsupnn2, nbsupnn3, rsacmd, typesej FROM rsa
