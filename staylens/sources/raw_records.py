"""Raw fixed-width stay records, each cut by the layout of its own version.

A record is one line: the stay part, then as many unit, diagnosis and procedure zones as three of its
fields say.  Where each field stands depends on the record's version, named by its first three
characters.  Layouts are data, delivered as ``version;zone;champ;debut;longueur;type`` lines.  They become
one row per version, which is joined to the records; so one projection of built-in expressions decodes
every version, and a new version needs no new code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAYOUT_FILE = "format_rsa.csv"
STAY_FIELDS = {
    "finess": "string", "cle_rsa": "string", "ansor": "string", "moissor": "string", "anseqta": "string",
    "ghm": "string", "noghs": "string", "typesej": "string", "dp": "string", "dr": "string", "duree": "int",
    "nbseance": "int", "nbrum": "int", "nbsupnn1": "int", "nbsupnn2": "int", "nbsupnn3": "int",
    "echpmsi": "string", "prov": "string", "schpmsi": "string", "dest": "string", "cdpu": "string",
    "uhcd": "int", "agean": "int", "sexe": "string"}
#: Zones after the stay part, in order: the field with their number, and their own fields.
ZONES = {
    "um": ("nbrum", {"typaut1": "string", "natsupp1": "string", "nbsupp1": "int", "dureesejpart": "int"}),
    "das": ("nbdas", {"diag": "string"}),
    "acte": ("nbacte", {"cdccam": "string", "phase": "string", "activite": "string", "nbexec": "int", "delai": "int"})}
RECORD_COLUMNS = [
    "fichier", "ligne_no", "finess", "annee", "mois", "cle_rsa", "ansor", "moissor", "anseqta", "ghm", "rsacmd",
    "rsatype", "rsacompx", *list(STAY_FIELDS)[6:], "um", "das", "actes"]


def layouts(lines: DataFrame) -> DataFrame:
    """One row per record version: place and length of every known field, of each zone, and all number fields."""
    part = F.split(F.rtrim("ligne", F.lit("\r")), ";")
    rows = (lines.where(F.col("fichier") == LAYOUT_FILE).select(
        F.get(part, F.lit(0)).alias("version"), F.get(part, F.lit(1)).alias("zone"), F.get(part, F.lit(2)).alias("champ"),
        F.get(part, F.lit(3)).try_cast("int").alias("at"), F.get(part, F.lit(4)).try_cast("int").alias("size"),
        F.get(part, F.lit(5)).alias("type")).where("at is not null and size is not null"))
    place = F.struct("at", "size")
    columns = []
    for zone, fields in {"rsa": [*STAY_FIELDS, "nbdas", "nbacte"], **{z: f for z, (_, f) in ZONES.items()}}.items():
        own = F.col("zone") == zone
        columns += [F.max(F.when(own & (F.col("champ") == name), place)).alias(f"{zone}_{name}") for name in fields]
        columns += [F.coalesce(F.max(F.when(own, F.col("at") + F.col("size") - 1)), F.lit(0)).alias(f"{zone}_length"),
                    F.collect_list(F.when(own & (F.col("type") == "entier"), place)).alias(f"{zone}_numbers")]
    return rows.groupBy("version").agg(*columns)


def _cut(place: Column, start: Column | int = 0) -> Column:
    return F.substr(F.col("line"), place["at"] + start, place["size"])


def _value(place: Column, kind: str, start: Column | int = 0) -> Column:
    """Text without its trailing blanks, or a number: NULL if blank or if it is none."""
    text = F.rtrim(_cut(place, start))
    return text.try_cast("int") if kind == "int" else F.coalesce(text, F.lit(""))


def _bad_number(numbers: str, start: Column | int = 0) -> Column:
    return F.exists(numbers, lambda place: ~_cut(place, start).rlike(r"\A(?:[0-9]+| *)\z"))


def decode_records(lines: DataFrame) -> DataFrame:
    """The ``.rsa`` lines of ``(fichier, ligne_no, ligne)``, decoded: ``RECORD_COLUMNS``, ``ligne`` and ``reason``.

    ``reason`` is NULL for a good record.  It is ``version`` for a version without a layout, ``count`` for a
    blank number of zones, ``number`` for a number field with other characters than digits, and ``length`` for
    a line that is longer or shorter than its zones.  Carriage returns at the end of a line are no part of it.
    """
    records = lines.where(F.col("fichier").endswith(".rsa")).select(
        "fichier", "ligne_no", "ligne", F.rtrim("ligne", F.lit("\r")).alias("line"))
    # A row for each version: small whatever the number of records.
    joined = records.withColumn("version", F.substring("line", 1, 3)).join(F.broadcast(layouts(lines)), "version", "left")
    counts = [_value(F.col(f"rsa_{count}"), "int").alias(f"n_{zone}") for zone, (count, _) in ZONES.items()]
    counted = joined.select("*", *counts)

    start, arrays, bad, blank = F.col("rsa_length"), [], F.lit(False), F.lit(False)
    for zone, (_, fields) in ZONES.items():
        n, size = F.col(f"n_{zone}"), F.col(f"{zone}_length")
        places = F.slice(F.sequence(F.lit(0), n), F.lit(1), n)  # 0 to n - 1, none for 0

        def element(i: Column) -> Column:
            values = [_value(F.col(f"{zone}_{name}"), kind, start + i * size).alias(name) for name, kind in fields.items()]
            if zone == "um":
                values.insert(0, (i + 1).alias("num_um"))
            return values[0] if len(values) == 1 else F.struct(*values)

        arrays.append(F.transform(places, element).alias("actes" if zone == "acte" else zone))
        bad = bad | F.exists(places, lambda i: _bad_number(f"{zone}_numbers", start + i * size))
        blank = blank | n.isNull()
        start = start + n * size
    reason = (F.when(F.col("rsa_length").isNull(), "version").when(_bad_number("rsa_numbers"), "number")
              .when(blank, "count").when(F.length("line") != start, "length").when(bad, "number"))
    name = F.split("fichier", r"\.")
    checked = counted.withColumn("reason", reason)
    good = lambda c: F.when(F.col("reason").isNull(), c)
    ghm = _value(F.col("rsa_ghm"), "string")
    stay = {n: _value(F.col(f"rsa_{n}"), kind) for n, kind in STAY_FIELDS.items()} | {
        "annee": F.get(name, F.lit(1)).try_cast("int"), "mois": F.get(name, F.lit(2)).try_cast("int"),
        "rsacmd": F.substring(ghm, 1, 2), "rsatype": F.substring(ghm, 3, 1), "rsacompx": F.substring(ghm, 6, 1)}
    zones = dict(zip(("um", "das", "actes"), arrays))
    return checked.select("fichier", "ligne_no", *[good((stay | zones)[c]).alias(c) for c in RECORD_COLUMNS[2:]],
                          F.when(F.col("reason").isNotNull(), F.col("ligne")).alias("ligne"), "reason")
