import os
import random
import weakref

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm.tokens import slices, text_encoder, token_ranks

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = ["a", "B", " ", "  ", "\n", " \n", "\t", "\x85", "\xa0", "\x1c", " ", "'s", "'LL", "’ll", "é", "É", "é", "Σ",
         "12", "½", "Ⅷ", "ª", "ÿ", "<|endoftext|>", "<|", "<s>", "▁", "\0", ".", "日本", "😀", "word", "x" * 70]


def odd_texts() -> list[str]:
    rng = random.Random(5)
    return ["", *PARTS, *("".join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(3000)),
            *(chr(i) + chr(j) for i in range(0, 256, 3) for j in range(0, 256, 5)), "Don't  stop " * 20_000]


@pytest.mark.parametrize("plain", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_the_library(name, plain):
    whole = Tokenizer.from_file(os.path.join(FOLDER, name))
    whole.encode_special_tokens = plain
    texts = odd_texts()
    expected = [code.ids for code in whole.encode_batch(texts, add_special_tokens=False)]
    encode = text_encoder(os.path.join(FOLDER, name), plain)
    assert encode(pa.array(texts)).to_pylist() == expected
    assert encode(pa.array(texts)).to_pylist() == expected  # from the pieces known by now


def test_encoder_takes_what_it_remembers_with_it():
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    remembered = weakref.WeakSet()
    for text in ("first words", "other words"):
        encode = text_encoder(path)
        encode(pa.array([text]))
        remembered.add(encode)
    del encode
    assert not remembered


def test_rank_file_gives_the_ids_of_the_same_vocabulary():
    whole = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    texts = odd_texts()
    expected = [code.ids for code in whole.encode_batch(texts, add_special_tokens=False)]
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    assert text_encoder(path)(pa.array(texts)).to_pylist() == expected
    # Merging by rank equals merging by pair if every token is what its own bytes encode to.
    tokens = {i: token.decode() for token, i in token_ranks(path).items() if token.decode(errors="ignore").encode() == token}
    assert all(code.ids == [i] for i, code in zip(tokens, whole.encode_batch(list(tokens.values()))))


def test_sentencepiece_model():
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    texts = odd_texts()
    assert text_encoder(path)(pa.array(texts)).to_pylist() == SentencePieceProcessor(model_file=path).encode(texts)


def test_slices_keep_all_rows_in_order():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 5, None, "b" * 30, "", "c" * 9, "d"], "n": range(6)})
    parts = list(slices([batch, batch.slice(0, 0)], slice_bytes=10))
    assert [n for part in parts for n in part.column("n").to_pylist()] == list(range(6))
    assert len(parts) > 2 and all(part.num_rows for part in parts)
