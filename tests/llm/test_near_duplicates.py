"""Near-duplicates and components against brute force over small made-up rows."""

import numpy as np
import pytest

from staylens.llm.components import connected_components
from staylens.llm.embeddings import near_duplicate_vectors
from staylens.llm.simhash import fingerprint, linked_fingerprints, simhash_near_duplicates


def _brute_components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_components_of_a_chain_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3), (50, 49)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(30)} | {49: 49, 50: 49} \
        or got == {i: 0 for i in range(1, 21)} | {100 + i: 100 for i in range(1, 30)} | {50: 49}


def test_vectors_link_like_brute_force(spark):
    draw = np.random.default_rng(0)
    centres = draw.normal(size=(12, 16))
    rows = []
    for i in range(150):
        v = centres[i % 12] + draw.normal(size=16) * draw.choice([0.0, 0.1, 0.35])
        rows.append((i, [float(x) for x in v], int(i % 3 == 0)))
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, [None] * 16, 1),
           (204, [1.0] * 16, None), (205, [], 1), (206, [1e200] * 16, 1), (207, [1e-200] * 16, 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_duplicate_vectors(df, recall=0.999999).collect()}
    assert len(got) == len(rows) + len(odd)

    def linked(a, b):
        (_, x, l), (_, y, m) = rows[a], rows[b]
        return a != b and l == m and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93
    roots = _brute_components(range(150), linked)
    for i in range(150):
        assert got[i].n_links == sum(linked(i, j) for j in range(150))
        assert got[i].component_id == roots[i] and got[i].kept == (roots[i] == i)
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in range(200, 206))
    assert got[206].n_links == got[207].n_links == 1 and got[207].component_id == 206


def test_empty_tables(spark):
    assert near_duplicate_vectors(spark.createDataFrame(
        [], "vec_id long, embedding array<float>, label int")).count() == 0
    assert simhash_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("distance", [1, 2])
@pytest.mark.parametrize("crowd", [2, 64])
def test_fingerprints_link_like_brute_force(spark, monkeypatch, distance, crowd):
    """Also where segment values are crowded, which a low limit brings about."""
    monkeypatch.setattr("staylens.llm.simhash.CROWD", crowd)
    draw = np.random.default_rng(distance)
    values = {0, -1}
    for _ in range(6):
        base = int(draw.integers(-2**62, 2**62))
        for _ in range(12):
            for bit in draw.integers(0, 63, draw.integers(0, 4)):
                base ^= 1 << int(bit)
            values.add(base)
    values = sorted(values)
    edges = linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), distance)
    got = {r.node: r.component for r in connected_components(edges).collect()}
    roots = _brute_components(values, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= distance)
    assert [got.get(v, v) for v in values] == [roots[v] for v in values]


def test_documents_keep_one_per_component(spark):
    rows = [(3, "One two three four"), (1, "one TWO three\tfour"), (5, None), (4, " "), (4, " "), (9, "other words here"),
            (None, "a b")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fp string")
    got = simhash_near_duplicates(df).collect()
    assert len(got) == 7 and {r.fp for r in got} == {"x"}
    assert {(r.doc_id, r.component_id) for r in got} == {(3, 1), (1, 1), (5, 4), (4, 4), (9, 9), (None, None)}
    assert sorted(str(r.doc_id) for r in got if r.kept) == ["1", "4", "9", "None"]
    assert fingerprint("") == 0 and fingerprint("A b") == fingerprint("a\nb")
