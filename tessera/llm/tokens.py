"""Tokenising texts with the files of public tokenizers.

``.json`` files are read with tokenizers, ``.model`` files with sentencepiece and
``.tiktoken`` rank files with tiktoken.
"""

from __future__ import annotations

import base64
import copy
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 22  # texts are encoded in slices of about this size
_CACHE_BYTES = 32 << 20  # a task's memory for the pieces that it has encoded
_ENTRY_BYTES = 200  # what a cached piece takes beside its characters and ids
_CACHED_CHARS = 64

# How .tiktoken vocabularies cut a text before they merge bytes.
_RANK_FILE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# How lower-casing vocabularies with word ends cut a text, and the same for characters up to U+00FF.
_WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTERS, _NUMBERS, _SPACES = "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
_PIECE = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_SPACES}{_LETTERS}{_NUMBERS}]+")


def _lists(rows: list[list[int]]) -> pa.ListArray:
    return pa.array(rows, pa.list_(pa.int32()))


class _Words:
    """A tokenizer that lower-cases and never joins across white space, signs or digits.

    Each distinct word is cut into its pieces, and a piece that repeats is encoded once.
    Words with characters beyond U+00FF or strings of special tokens are encoded as they are.
    """

    def __init__(self, model):
        from tokenizers.pre_tokenizers import ByteLevel
        self._model, self._known, self._size = model, {}, 0
        to_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._bytes = {code: to_bytes.pre_tokenize_str(chr(code))[0][0] for code in range(256)}
        specials = [re.escape(token.content) for token in model.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(["[^\0-\xff]", *specials]))

    def anew(self) -> _Words:
        """The same encoder without the pieces that this one has encoded."""
        other = copy.copy(self)
        other._known, other._size = {}, 0
        return other

    def _encode(self, piece: str) -> bytes:
        if self._special.search(piece):
            ids = self._model.encode(piece, add_special_tokens=False).ids
        else:
            ids = [token.id for token in self._model.model.tokenize(piece.translate(self._bytes))]
        found = array("i", ids).tobytes()
        if len(piece) <= _CACHED_CHARS:
            self._known[piece] = found
            self._size += _ENTRY_BYTES + len(piece) + len(found)
        return found

    def _ids(self, word: str) -> bytes:
        known = self._known
        if word in known:  # only pieces and special words are
            return known[word]
        pieces = [word] if self._special.search(word) else _PIECE.findall(word.lower())
        return b"".join([known[piece] if piece in known else self._encode(piece) for piece in pieces])

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        coded = words.values.dictionary_encode()
        ids = [self._ids(word) for word in coded.dictionary.to_pylist()]
        if self._size > _CACHE_BYTES:
            self._known.clear()
            self._size = 0
        ends = np.cumsum([0, *map(len, ids)]) // 4
        distinct = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        tokens = distinct.take(coded.indices)
        return pa.ListArray.from_arrays(tokens.offsets.take(words.offsets), tokens.values)


def token_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a .tiktoken file: the bytes of every token with its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _split_pattern(model) -> str | None:
    steps = (json.loads(model.to_str())["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    return steps[0].get("pattern", {}).get("Regex")


def text_encoder(path: str, plain_specials: bool = False) -> Callable[[pa.Array], pa.ListArray]:
    """A function from texts without nulls to the token ids that the file's library gives.

    No tokens are added at either end.  ``plain_specials`` treats strings of special
    tokens in texts as ordinary text, as .model and .tiktoken files always do.
    A Python worker reads the file once.  What the function remembers of texts goes with it,
    so a task that makes its own leaves nothing of them to the worker.
    """
    encode = _loaded(path, plain_specials)
    return encode.anew() if isinstance(encode, _Words) else encode


@lru_cache(maxsize=4)
def _loaded(path: str, plain_specials: bool) -> Callable[[pa.Array], pa.ListArray]:
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        pieces = SentencePieceProcessor(model_file=path)
        return lambda texts: _lists(pieces.encode(texts.to_pylist(), num_threads=1))
    if path.endswith(".tiktoken"):
        from tiktoken import Encoding
        merges = Encoding("ranks", pat_str=_RANK_FILE_SPLIT, mergeable_ranks=token_ranks(path), special_tokens={})
        return lambda texts: _lists([merges.encode_ordinary(text) for text in texts.to_pylist()])
    from tokenizers import Tokenizer
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    model = Tokenizer.from_file(path)
    model.encode_special_tokens = plain_specials
    if _split_pattern(model) == _WORD_SPLIT:
        return _Words(model)
    return lambda texts: _lists([code.ids for code in model.encode_batch(texts.to_pylist(), add_special_tokens=False)])


def token_texts(path: str) -> list[bytes]:
    """The bytes that each token of a .tiktoken or .model file stands for, by id."""
    if path.endswith(".tiktoken"):
        ranks = token_ranks(path)
        return sorted(ranks, key=ranks.get)
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    pieces = ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))
    return [bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in pieces]


@lru_cache(maxsize=4)
def safe_cut(path: str) -> re.Pattern | None:
    """Where a text can be cut so that its parts, encoded alone, have the tokens of the whole.

    What the pattern matches belongs to neither part.  None: this tokenizer's texts stay whole.
    """
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        inside = any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size()))
        # The library puts a space before each text, in place of the one that is left out.
        return None if inside else re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")
    if path.endswith(".json"):
        from tokenizers import Tokenizer, pre_tokenizers
        model = Tokenizer.from_file(path)
        by_words = model.normalizer is None and isinstance(model.pre_tokenizer, pre_tokenizers.ByteLevel)
        if not by_words and _split_pattern(model) != _WORD_SPLIT:
            return None
    return re.compile(r"(?<=\S)(?= )")  # a token may begin with a space but has none after another character


def slices(batches: Iterable[pa.RecordBatch], text_col: str = "text",
           slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``slice_bytes`` of text; a longer text is alone."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text_col)).fill_null(0).to_numpy(zero_copy_only=False)
        runs = np.cumsum(sizes, dtype=np.int64) // slice_bytes
        starts = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(runs)]
        for start, end in zip(starts, starts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
