import random
from collections import Counter

import numpy as np

from tessera.llm.quality import document_quality, repeated_words, text_statistics


def plain_repeats(words):
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)})


def test_repeated_windows_match_a_plain_count():
    rng = random.Random(8)
    for n in (0, 1, 5, 6, 12, 60, 400):
        for kinds in (1, 2, 4):
            codes = [rng.randrange(kinds) for _ in range(n)]
            assert repeated_words(np.array(codes, np.int64)) == plain_repeats(codes)


def test_counts_of_a_text():
    counts, _ = text_statistics("a b\x1fc #*\n\na b\x1fc #*\n \n\xa0 é")
    assert counts == [8, 14, 4, 1, 0]
    assert text_statistics(None)[0] == [0, 0, 0, 0, 0]


def test_anomalous_texts_are_dropped_and_clean_ones_stay(spark):
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("mor", "tel", "sun", "var", "kin", "lo") for b in ("ta", "ner", "dish", "o", "ul", "per")]
    clean = [" ".join(rng.choices(words, k=rng.randint(60, 200))) for _ in range(400)]
    noise = [" ".join(w + rng.choice(["$$$", "***", "%%%"]) for w in rng.choices(words, k=150)) for _ in range(30)]
    odd = [None, "", "too short", "again and again we " * 40]
    rows = [(i, t, 1.0) for i, t in enumerate(clean + noise + odd)] + [(0, clean[0], 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, anomaly double")
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(0, 430, 2)] + [(1, None)], "doc_id long, quality int")
    found = document_quality(docs, labels).collect()
    assert len(found) == len(rows)
    kept = {r.doc_id: r.kept for r in found}
    assert all(r.base_failed for r in found if r.doc_id >= 430)
    assert sum(kept[i] for i in range(1, 400, 2)) >= 190  # ids without labels
    assert sum(kept[i] for i in range(401, 430, 2)) <= 2
    assert document_quality(docs.limit(0), labels).count() == 0
    unlabelled = document_quality(docs, labels.limit(0)).collect()
    assert all(r.kept != r.base_failed for r in unlabelled)
