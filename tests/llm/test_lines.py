import random

from tessera.llm.lines import drop_repeated_lines, repeated_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain(rows):
    """Compare every line with all earlier ones."""
    seen, out = [], {}
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        kept = []
        for line in (text or "").split("\n"):
            words = line.split()
            repeats = words and any(
                words == w or max(len(words), len(w)) >= 5 and abs(len(words) - len(w)) <= 1
                and distance(words, w) <= 1 for w in seen)
            seen.append(words)
            kept += [] if repeats else [line]
        out[doc_id] = None if text is None else "\n".join(kept)
    return out


def test_matches_a_comparison_of_all_lines(spark):
    rng = random.Random(3)
    words = "ab cd ef gh ij kl mn op qr st".split()
    pool = [rng.choices(words, k=n) for n in (1, 4, 5, 6, 9, 10, 10, 11, 12, 25, 40)]
    for line in list(pool):
        for _ in range(4):  # one and two words inserted, deleted or replaced
            edited = list(line)
            for _ in range(rng.randint(1, 2)):
                at = rng.randrange(len(edited) + 1)
                edited[at:at + rng.randint(0, 1)] = [rng.choice(words)] * rng.randint(0, 1)
            pool.append(edited)
    rows = [(i, "\n".join(" ".join(w) for w in rng.choices(pool, k=rng.randint(0, 6)))) for i in range(60)]
    rows += [(None, " ".join(pool[9])), (100, None), (101, ""), (102, "\n\n"), (103, "new " * 20_000), rows[5], rows[5]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, line_no string")
    got = drop_repeated_lines(docs).collect()
    assert len(got) == len(rows) and {r.line_no for r in got} == {"x"}
    expected = plain(rows)
    for r in got:
        assert r.text == expected[r.doc_id], r.doc_id
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_spacing_and_line_ends_do_not_count(spark):
    line = "ab cd ef gh ij kl mn op qr st"
    texts = [line, line + "\r", "\t" + line, line.replace(" ", "  "), line + "  ", line.replace(" ", "\t", 1) + "\r\nnew words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got == plain(list(enumerate(texts))) == {0: line, 1: "", 2: "", 3: "", 4: "", 5: "new words"}


def test_short_lines(spark):
    rows = [(0, "Page header\n\nUnder the Example License version 1.0 only\none two three four"),
            (1, "Page header\n\nUnder the Example License version 2.0 only\none two three four five"),
            (2, "Page footer\none two three six")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got == plain(rows) == {0: rows[0][1], 1: "", 2: rows[2][1]}


def test_documents_whose_hashes_collide_stay_apart(spark):
    line = "ab cd ef gh ij kl mn"
    rows = [(7, 0, f"first\n{line}"), (7, 1, f"{line} op\nsecond"), (7, 2, f"third\n\n{line}"), (7, None, "fourth\nfifth")]
    got = repeated_lines(spark.createDataFrame(rows, "doc long, doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line_nos) for r in got) == [(1, [0]), (2, [2])]
