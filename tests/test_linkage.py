"""Stays followed from one delivery to the next by their unit records."""

from staylens.operators import linkage
from staylens.operators.components import linked_groups
from staylens.operators.linkage import compare_deliveries
from staylens.sources.schemas import TRA


def test_long_chains_and_hubs_become_one_group_each(spark):
    chain = [(f"c{n:04}", f"c{n + 1:04}") for n in range(200)]
    links = chain + chain[:5] + [("hub", f"x{n}") for n in range(50)] + [("alone", "alone"), ("b", "a"), ("a", "b")]
    found = {r.node: r.smallest for r in linked_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    assert found == {f"c{n:04}": "c0000" for n in range(1, 201)} | {f"x{n}": "hub" for n in range(50)} | {"b": "a"}
    assert linked_groups(spark.createDataFrame([], "a string, b string")).isEmpty()


def test_what_became_of_each_stay(spark):
    def delivery(**stays):
        return spark.createDataFrame([("F", key, "n", rum.split("+")) for key, rum in stays.items()]
                                     + [("G", "same", "n", ["1", " ", None])], TRA)
    found = compare_deliveries(
        delivery(same="1+2", more="3", merged1="4", merged2="5", split="6+7", gone="8", mixed1="a", mixed2="a+b"),
        delivery(renamed="2+1", more="3+3x", merged="4+5", half1="6", half2="7", new="9", mixed1="a", mixed2="b+a"))
    kinds = {(r.livraison, r.finess, r.cle_rsa): (r.groupe, r.nature, r.n_avant, r.n_apres, r.partages) for r in found.collect()}
    assert kinds == {
        ("avant", "F", "same"): ("1", "inchange", 1, 1, []), ("apres", "F", "renamed"): ("1", "inchange", 1, 1, []),
        ("avant", "F", "more"): ("3", "modifie", 1, 1, []), ("apres", "F", "more"): ("3", "modifie", 1, 1, []),
        ("avant", "F", "merged1"): ("4", "fusion", 2, 1, []), ("avant", "F", "merged2"): ("4", "fusion", 2, 1, []),
        ("apres", "F", "merged"): ("4", "fusion", 2, 1, []), ("avant", "F", "split"): ("6", "scission", 1, 2, []),
        ("apres", "F", "half1"): ("6", "scission", 1, 2, []), ("apres", "F", "half2"): ("6", "scission", 1, 2, []),
        ("avant", "F", "gone"): ("8", "supprime", 1, 0, []), ("apres", "F", "new"): ("9", "nouveau", 0, 1, []),
        **{(d, "F", k): ("a", "mixte", 2, 2, ["a"]) for d in ("avant", "apres") for k in ("mixed1", "mixed2")},
        **{(d, "G", "same"): ("1", "inchange", 1, 1, []) for d in ("avant", "apres")}}


def test_only_stays_of_different_records_are_searched_for_groups(spark, monkeypatch):
    searched = []
    monkeypatch.setattr(linkage, "linked_groups", lambda links: searched.append(links.collect()) or linked_groups(links))
    same = [("F", f"s{n}", "n", [f"{n}a", f"{n}b", f"{n}c"]) for n in range(20)]
    before = spark.createDataFrame([*same, ("F", "x", "n", ["x1", "x2"])], TRA)
    after = spark.createDataFrame([*same, ("F", "x", "n", ["x1"]), ("F", "y", "n", ["x2"])], TRA)
    kinds = [r.nature for r in compare_deliveries(before, after).collect()]
    assert sorted(kinds) == ["inchange"] * 40 + ["scission"] * 3
    assert [[(link.a.rum, link.b.rum) for link in links] for links in searched] == [[("x2", "x1")]]
