"""Declared schemas of every input table.

Codes are strings so that leading zeros survive (``'07'``, ``'9999'``,
``'010000017'``); counts are integers; money is decimal.  Reading with a
declared schema avoids inference, keeps partition columns such as ``finess``
as strings, and makes a malformed file fail loudly instead of silently
changing a column type.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

S, I = StringType(), IntegerType()
MONEY = DecimalType(12, 2)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RSA = _schema(
    ("finess", S), ("annee", I), ("mois", I), ("cle_rsa", S), ("ansor", S),
    ("moissor", S), ("anseqta", S), ("ghm", S), ("rsacmd", S), ("rsatype", S),
    ("rsacompx", S), ("noghs", S), ("typesej", S), ("dp", S), ("dr", S),
    ("duree", I), ("nbseance", I), ("nbrum", I), ("nbsupnn1", I), ("nbsupnn2", I),
    ("nbsupnn3", I), ("echpmsi", S), ("prov", S), ("schpmsi", S), ("dest", S),
    ("cdpu", S), ("uhcd", I), ("agean", I), ("sexe", S),
)

RSA_UM = _schema(
    ("finess", S), ("cle_rsa", S), ("num_um", I), ("typaut1", S), ("natsupp1", S),
    ("nbsupp1", I), ("dureesejpart", I),
)

ACTES = _schema(
    ("finess", S), ("cle_rsa", S), ("cdccam", S), ("phase", S), ("activite", S),
    ("nbexec", I), ("delai", I),
)

DAS = _schema(("finess", S), ("cle_rsa", S), ("diag", S))

MED = _schema(
    ("finess", S), ("cle_rsa", S), ("ucd", S), ("indication", S), ("quantite", I),
    ("prix_unitaire", DoubleType()),
)

ANO = _schema(
    ("finess", S), ("cle_rsa", S), ("cle_chainage", S), ("factam", S),
    ("code_retour", S), ("dt_entree", DateType()), ("dt_sortie", DateType()),
    ("recu_le", TimestampNTZType()),
)

LEG_TEXT = _schema(("fichier", S), ("ligne_no", I), ("ligne", S))

TARIFS_GHS = _schema(
    ("ghs", S), ("anseqta", S), ("seq", I), ("tarif_base", MONEY),
    ("borne_basse", I), ("borne_haute", I), ("tarif_exh", MONEY),
)

TARIFS_SUPP = _schema(
    ("anseqta", S), ("cgeo", DecimalType(4, 2)), ("nn1", MONEY), ("nn2", MONEY),
    ("nn3", MONEY), ("rea", MONEY),
)

IPA_LISTS = _schema(("liste", S), ("anseqta", S), ("code", S), ("titre", S), ("phase", S))

CCAM_LABELS = _schema(("code", S), ("libelle", S), ("regroupement", S))

GHM_GROUPS = _schema(("ghm", S), ("anseqta", S), ("domaine", S), ("libelle", S))

TRA = _schema(("finess", S), ("cle_rsa", S), ("nas", S), ("rum", ArrayType(S)))

RAW_TEXT = _schema(("fichier", S), ("ligne_no", LongType()), ("ligne", S))

TARIFS_EXB = _schema(("ghs", S), ("anseqta", S), ("forfait_exb", MONEY), ("tarif_exb", MONEY))

COHORTS = _schema(
    ("theme", S), ("cohorte", S), ("diags", ArrayType(S)), ("positions_diags", ArrayType(I)),
    ("diags_exclus", ArrayType(S)), ("ghm", ArrayType(S)), ("actes", ArrayType(S)), ("dureemax", I),
    ("agemin", I), ("agemax", I), ("vars", ArrayType(S)),
)

TABLES: dict[str, StructType] = {
    "rsa": RSA,
    "rsa_um": RSA_UM,
    "actes": ACTES,
    "das": DAS,
    "med": MED,
    "ano": ANO,
    "leg_text": LEG_TEXT,
    "tarifs_ghs": TARIFS_GHS,
    "tarifs_supp": TARIFS_SUPP,
    "ipa_lists": IPA_LISTS,
    "ccam_labels": CCAM_LABELS,
    "ghm_groups": GHM_GROUPS,
    "tra": TRA,
    "raw_text": RAW_TEXT,
    "tarifs_exb": TARIFS_EXB,
    "cohorts": COHORTS,
}

# The stay key: cle_rsa restarts in every facility, so it is only unique
# together with the facility number.
STAY_KEY = ["finess", "cle_rsa"]
