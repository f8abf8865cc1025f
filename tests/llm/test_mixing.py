import random
from collections import Counter, defaultdict

from tessera.llm.mixing import mix_documents, source_targets


def plain_targets(sizes, weights, share, most):
    """Targets by handing out the excess again and again."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, full = {s: 0.0 for s in order}, share * sum(sizes.values()), set()
    while left > 1e-6 and len(full) < len(order):
        free = sum(weight[s] for s in order if s not in full)
        gifts = {s: left * weight[s] / free for s in order if s not in full}
        left = 0.0
        for s, gift in gifts.items():
            target[s] += gift
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                full.add(s)
    return target


def test_targets_share_the_excess_by_weight(spark):
    rng = random.Random(2)
    for n in (1, 2, 9):
        sizes = {None if i == 1 else f"s{i}é": rng.choice([0, 3, 50, 2000]) for i in range(n)}
        rows = spark.createDataFrame([(s, float(v)) for s, v in sizes.items()], "source string, size double")
        got = {r.source: r.target for r in source_targets(rows.selectExpr("source", "cast(size as long) size")).collect()}
        expected = plain_targets(sizes, (5, 2, 1), 1.5, 2)
        assert got.keys() == expected.keys()
        assert all(abs(got[s] - expected[s]) < 1e-3 for s in got), (got, expected)


def test_mix_is_whole_documents_near_the_targets_and_repeats(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(1, 90)), rng.choice(["a", "a", "a", "b", "c", None]), "kept")
            for i in range(600)] + [(600, None, "a", "x"), (601, "", "only empty", "x"), (None, "w w", "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    first, again = (sorted(mix_documents(d).collect(), key=str) for d in (docs, docs.repartition(7)))
    assert first == again and set(map(tuple, first)) <= set(rows)
    assert max(Counter(r.doc_id for r in first).values()) <= 2
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    for r in first:
        taken[r.source] += len((r.text or "").split())
    for source, target in plain_targets(sizes, (5, 2, 1), 1.5, 2).items():
        assert abs(taken[source] - target) <= 0.02 * target + 1
    assert mix_documents(docs.limit(0)).count() == 0
