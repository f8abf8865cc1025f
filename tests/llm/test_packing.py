import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tessera.llm.packing import TOKENIZER_FILE, pack_documents, pack_histogram

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
ODD = ["", "  \n", "Don't  stop now x", "É é ́a İ Σας ß", "<|endoftext|> a<|endoftext|>b", "x" * 500,
       "日本語 текст 123 4.5!?", "a\x1cb\x85c", "ﬁ \U0001f600‍"]


def test_histogram_packs_hold_every_piece_and_little_padding():
    rng = random.Random(3)
    for counts in ({}, {7: 1000}, {4096: 3, 1: 5}, {i: rng.randint(1, 900) for i in range(1, 4097, 3)}):
        packed = defaultdict(int)
        packs = pack_histogram(counts, 4096)
        for count, content in packs:
            assert count > 0 and sum(n * each for n, each in content) <= 4096
            for n, each in content:
                packed[n] += count * each
        assert packed == counts
        tokens = sum(n * c for n, c in counts.items())
        assert sum(c for c, _ in packs) <= 1.02 * tokens / 4096 + 2


def test_round_trip_of_all_ids(spark):
    rng = random.Random(9)
    texts = [None, *ODD, *(" ".join(rng.choices("alpha beta gamma delta Ünder 12".split(), k=k)) for k in
                           (1, 1, 1, 30, 30, 63, 64, 65, 200, 1000))]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string")
    pieces = pack_documents(docs, PATH, sequence_tokens=64).collect()
    whole = Tokenizer.from_file(PATH)
    seen, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = [*whole.encode(texts[p.doc_id] or "", add_special_tokens=False).ids, 2]
        part = np.array(ids[p.start:p.start + p.length], "<u4").tobytes()
        assert (p.ids_crc32, p.doc_tokens, 4 * p.length) == (zlib.crc32(part), len(ids), len(part))
        seen[p.doc_id] += range(p.start, p.start + p.length)
        sequences[p.sequence_id].append((p.offset, p.length))
    for i in range(len(texts)):
        copies = 2 if i == 3 else 1
        n = len(whole.encode(texts[i] or "", add_special_tokens=False).ids) + 1
        assert sorted(seen[i]) == sorted([*range(n)] * copies)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert sorted(sequences) == list(range(len(sequences)))
    assert pack_documents(docs.limit(0), PATH).count() == 0
