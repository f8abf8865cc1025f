import random

import numpy as np

from tessera.llm import repeated_spans
from tessera.llm.repeated_spans import LENGTH, remove_repeated_spans, sorted_suffixes


def plain(rows):
    """For each document, the bytes left after marking all strings that earlier ones have."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        marked, own = bytearray(len(data)), set()
        for i in range(len(data) - LENGTH + 1):
            own.add(data[i:i + LENGTH])
            if data[i:i + LENGTH] in seen:
                marked[i:i + LENGTH] = b"\1" * LENGTH
        seen |= own
        out[doc_id] = bytes(b for b, m in zip(data, marked) if not m), bytes(marked)
    return out


def test_suffixes_are_sorted_within_their_groups():
    rng = random.Random(1)
    text = bytes(rng.choices(b"ab", k=40)) * 6 + bytes(rng.choices(b"ab", k=300)) + b"a" * 90
    starts = np.array(rng.sample(range(len(text) - LENGTH + 1), len(text) - LENGTH + 1))
    group = np.sort(np.array(rng.choices([0, 1, 1, 1, 2, 5], k=len(starts))))
    order, new = sorted_suffixes(np.frombuffer(text, np.uint8), starts, group)
    assert sorted(order) == list(range(len(starts)))
    found = [(group[i], text[starts[i]:starts[i] + LENGTH]) for i in order]
    assert found == sorted(found)
    assert list(new) == [True] + [a != b for a, b in zip(found, found[1:])]


def test_suffixes_are_sorted_when_hashes_collide(monkeypatch):
    monkeypatch.setattr(repeated_spans, "_BYTES", np.zeros(256, np.uint64))
    text = bytes(random.Random(2).choices(b"abc", k=200))
    starts = np.arange(len(text) - LENGTH + 1)
    order, new = sorted_suffixes(np.frombuffer(text, np.uint8), starts, np.zeros(len(starts), np.int64))
    found = [text[i:i + LENGTH] for i in order]
    assert found == sorted(found) and new.sum() == len(set(found))


def test_matches_a_comparison_of_all_strings(spark):
    rng = random.Random(7)
    piece = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passages = [piece(n) for n in (40, 49, 50, 51, 60, 75, 120, 400)]
    rows = [(i, "".join(rng.choice([piece(rng.randint(0, 60)), rng.choice(passages), rng.choice(passages)[5:70]])
                        for _ in range(rng.randint(0, 8)))) for i in rng.sample(range(1000), 80)]
    rows += [(None, passages[7]), (1001, None), (1002, ""), (1003, "a" * 3000), (1004, "a" * 70), (1005, passages[7] * 2)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, doc string")
    expected = plain(rows)
    found = remove_repeated_spans(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        kept, marked = expected[r.doc_id]
        assert bytes(r.kept) == kept, r.doc_id
        spans = bytearray(r.n_bytes)
        for s in r.spans:
            spans[s.start:s.end] = b"\1" * (s.end - s.start)
        assert bytes(spans) == marked
    assert remove_repeated_spans(docs.limit(0)).count() == 0


def test_suffixes_sort_by_unsigned_bytes_up_to_the_last():
    base = bytes([0, 255, 128, 127]) * 13
    texts = [base[:i] + bytes([b]) + base[i + 1:LENGTH] for i in (0, 7, 8, 41, 42, 48, 49) for b in (0, 1, 127, 128, 255)]
    starts = np.arange(len(texts)) * LENGTH
    order, new = sorted_suffixes(np.frombuffer(b"".join(texts), np.uint8), starts, np.zeros(len(texts), np.int64))
    assert [texts[i] for i in order] == sorted(texts) and new.sum() == len(set(texts))
    nothing = np.zeros(0, np.int64)
    assert [len(x) for x in sorted_suffixes(np.zeros(0, np.uint8), nothing, nothing)] == [0, 0]
