"""Raw stay records against a plain line-by-line reading, and hand-written odd lines."""

import re
from collections import defaultdict

import pytest

from staylens.plans import ingest
from staylens.sources import raw_records as R

from .conftest import data_dir


def _plain(rows):
    """``{(fichier, ligne_no): record or None}``, read one line at a time."""
    layout = defaultdict(lambda: defaultdict(dict))
    for fichier, _, line in rows:
        if fichier == "format_rsa.csv" and not line.startswith("version;"):
            version, zone, field, at, size, kind = line.rstrip("\r").split(";")
            layout[version][zone][field] = (int(at) - 1, int(size), kind)

    def read(text, fields):
        out = {}
        for name, (at, size, kind) in fields.items():
            raw = text[at:at + size]
            if kind == "entier" and raw.strip(" ") and not re.fullmatch("[0-9]+", raw):
                raise ValueError
            out[name] = raw.rstrip(" ") if kind == "texte" else int(raw) if raw.strip(" ") else None
        return out

    def record(line):
        zones = layout[line[:3]]
        length = {z: max(a + n for a, n, _ in f.values()) for z, f in zones.items()}
        stay, at, children = read(line, zones["rsa"]), length["rsa"], {}
        for zone, count in (("um", "nbrum"), ("das", "nbdas"), ("acte", "nbacte")):
            children[zone] = [read(line[at + i * length[zone]:][:length[zone]], zones[zone]) for i in range(stay[count])]
            at += stay[count] * length[zone]
        if len(line) != at:
            raise ValueError
        return stay, children

    out = {}
    for fichier, no, line in rows:
        if fichier.endswith(".rsa"):
            try:
                out[fichier, no] = record(line.rstrip("\r"))
            except (ValueError, TypeError, KeyError):
                out[fichier, no] = None
    return out


def _compare(records, rejects, rows):
    want = _plain(rows)
    got = {(r.fichier, r.ligne_no): r for r in records.collect()}
    assert len(got) + rejects.count() == len(want) and set(got) == {k for k, v in want.items() if v}
    for key, r in got.items():
        stay, children = want[key]
        assert {f: r[f] for f in R.STAY_FIELDS} == {f: stay[f] for f in R.STAY_FIELDS}
        assert (r.rsacmd, r.rsatype, r.rsacompx) == (r.ghm[:2], r.ghm[2:3], r.ghm[5:6])
        assert f"{r.finess}.{r.annee}.{r.mois}" == key[0][:-4] or "odd" in key[0]
        assert [u.asDict() for u in r.um] == [{"num_um": i + 1, **u} for i, u in enumerate(children["um"])]
        assert r.das == [d["diag"] for d in children["das"]]
        assert [a.asDict() for a in r.actes] == children["acte"]


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_delivered_records_like_a_plain_reading(spark, tmp_out, store):
    root = data_dir(store)
    lines = spark.read.parquet(f"{root}/raw_text.parquet")
    result = ingest.load_raw_records_job(spark, root, tmp_out)
    assert result.table.columns == R.RECORD_COLUMNS
    _compare(result.table, result.quarantine, [tuple(r) for r in lines.select("fichier", "ligne_no", "ligne").collect()])
    for name, column in (("units", "um"), ("diagnoses", "das"), ("procedures", "actes")):
        written = spark.read.parquet(f"{tmp_out}/{name}").count()
        assert written == result.table.selectExpr(f"coalesce(sum(size({column})), 0)").first()[0]
    assert spark.read.parquet(f"{tmp_out}/stays").count() == result.table.count()


def test_odd_lines_are_rejected_with_their_reason(spark):
    """Invented layouts of two versions, and lines with one fault each."""
    fields = {"rsa": ["version:3:texte", "nbrum:1:entier", "nbdas:1:entier", "nbacte:1:entier", "ghm:2:texte", "duree:2:entier"],
              "um": ["typaut1:1:texte", "nbsupp1:2:entier"], "das": ["diag:2:texte"], "acte": ["cdccam:2:texte"]}
    layout = []
    for version in ("A01", "A02"):
        for zone, parts in fields.items():
            at = 1
            for part in parts if version == "A01" else [parts[0], *parts[:0:-1]]:
                name, size, kind = part.split(":")
                layout.append(f"{version};{zone};{name};{at};{size};{kind}")
                at += int(size)
    lines = {"A01110G 12x 1 d": "number", "A01110G 12x01 ": "length", "A01110G   x12d ": None, "A02 112G 00": "length", "A02 3 000": "length",
             "A01000GH  \r\r": None, "A01000GH 1": "number", "A01000GH1x": "number", "A01 00GH01": "count", "A01": "count",
             "Z99": "version", "": "version", "A01100GH01x-1": "number", "A01000GH01 ": "length", "A01100GH01x٣٣": "number"}
    rows = [("format_rsa.csv", i + 1, x) for i, x in enumerate(["version;zone;champ;debut;longueur;type", *layout])]
    rows += [("odd.2024.1.rsa", i + 1, x) for i, x in enumerate(lines)] + [("other.txt", 1, "A01000GH01")]
    df = R.decode_records(spark.createDataFrame(rows, "fichier string, ligne_no long, ligne string"))
    got = {r.ligne_no: r for r in df.collect()}
    plain = _plain(rows)
    for i, (line, reason) in enumerate(lines.items()):
        assert (got[i + 1].reason is None) == (plain["odd.2024.1.rsa", i + 1] is not None), line
        assert (got[i + 1].reason is None) == (reason is None) or line.startswith("A02"), (line, got[i + 1].reason)
        if reason and not line.startswith("A02"):
            assert got[i + 1].reason == reason and got[i + 1].ligne == line, line
