import random

import pytest
import xxhash

from tessera.llm.components import connected_components
from tessera.llm.simhash import close_fingerprints, drop_near_duplicates, fingerprint, near_duplicates


def plain_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def distance(a, b):
    return ((a ^ b) & (2**64 - 1)).bit_count()


def test_fingerprint_takes_the_majority_of_every_bit():
    text = "The  cat sat\ton the Cat Sat on É x"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode()) & (2**64 - 1) == expected
    assert fingerprint(b" \n") == 0
    assert fingerprint(b"One two") & (2**64 - 1) == xxhash.xxh64_intdigest(b"one two", 42)


@pytest.mark.parametrize("most, segments, crowded", [
    (0, 2, 64), (1, 2, 64), (2, 2, 64), (3, 2, 64), (2, 1, 64), (2, 3, 64), (2, 4, 2), (2, 2, 1), (2, 2, 3), (3, 2, 2)])
def test_links_connect_what_all_pairs_connect(spark, most, segments, crowded):
    rng = random.Random(5)
    prints = {0, 1, -1, -(2**63)}
    for _ in range(30):
        x = rng.getrandbits(64) - 2**63
        for _ in range(4):
            prints.add(x)
            for _ in range(rng.randint(1, 2)):
                x ^= 1 << rng.randrange(63)
    links = close_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), most, segments, crowded)
    got = {r.node: r.component for r in connected_components(links).collect()}
    expected = plain_components(sorted(prints), lambda a, b: distance(a, b) <= most)
    assert {p: got.get(p, p) for p in prints} == expected


def test_long_chains_are_one_component(spark):
    edges = spark.range(1, 300).selectExpr("id AS a", "id - 1 AS b")
    found = connected_components(edges).collect()
    assert {r.node for r in found} == set(range(300)) and {r.component for r in found} == {0}


def test_documents_get_the_smallest_reachable_id(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(7, base, 1), (3, base + " end", 2), (9, None, 3), (8, " \t", 4), (8, " \t", 4), (None, "other text here", 5),
            (5, "completely different words stand here", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = [(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()]
    prints = [(i, fingerprint((t or "").encode())) for i, t, _ in rows]
    near = distance(prints[0][1], prints[1][1]) <= 2
    expected = [(7, 3 if near else 7), (3, 3), (9, 8), (8, 8), (8, 8), (None, None), (5, 5)]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    texts = ["first text " * 30, "second words of another kind " * 20, "third story with its own ending " * 20]
    # Id 4 stands for two different texts, one of them a copy; one row is repeated; two ids are null.
    rows = [(4, texts[0], 1), (2, texts[1], 2), (4, texts[1], 3), (6, texts[0], 4), (4, texts[0], 5),
            (None, texts[2], 6), (None, texts[2], 7), (None, texts[1], 8), (9, None, 9), (8, "", 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted(
        [(4, texts[0]), (2, texts[1]), (None, texts[2]), (8, "")], key=str)
    assert drop_near_duplicates(docs.limit(0)).count() == 0
