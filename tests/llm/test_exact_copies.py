import hashlib

from tessera.llm.exact_copies import exact_copies
from tessera.llm.texts import _UPPER


def lowered(text):
    return (text or "").translate(str.maketrans(_UPPER, _UPPER.lower()))


def test_groups_match_a_plain_comparison_of_texts(spark):
    rows = [(1, "Same\ntext", "a"), (2, "same\nTEXT", "b"), (3, "same\ntext\n", "c"), (4, None, "d"),
            (5, "", "e"), (6, "É", "f"), (7, "é", "g"), (8, "text\nsame", "h"), (9, "x" * 100_000, "i"),
            (10, "X" * 100_000, None), (10, "X" * 100_000, None), (None, "alone", "k"), (11, "a\n\na", "l"),
            (12, "a\na\n", "m")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string")
    found = {r.doc_id: r for r in exact_copies(docs).collect()}
    plain = {}
    for i, text, _ in set(rows):
        plain.setdefault(lowered(text), []).append(i)
    assert len(found) == len({r[0] for r in rows})
    for text, ids in plain.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            row = found[i]
            assert (row.keep_id, row.group_size, row.kept) == (keep, len(ids), i == keep)
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_no_documents_give_no_rows(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
