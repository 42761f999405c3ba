"""Token ids of texts by a byte-level BPE tokenizer file, cut into pieces of bounded length."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tripmeter.llm import tables
from tripmeter.llm.text_arrays import slices

#: How byte-level BPE splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = 50_000
PIECES = "doc_id long, piece int, start long, length long, ids binary"


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: itself if visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class TokenIds:
    """Encodes texts with tiktoken, by the vocabulary and to the same ids as the tokenizer file.

    That library splits a text by a pattern that fails on very long white space. Such texts go to the
    slower library that the file is written for, as do texts that hold one of its special tokens.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): rank for token, rank in vocabulary.items()}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        long_space = len(text) >= LONG_SPACE and re.search(rf"(?<!\s)\s{{{LONG_SPACE}}}", text)
        if long_space or any(token in text for token in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes()
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()


token_ids = cache(TokenIds)


def _pieces(batches: Iterator[pa.RecordBatch], path: str, length: int) -> Iterator[pa.RecordBatch]:
    encode = token_ids(path)
    for batch in slices(batches, "text", 1 << 20):
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = encode(text or "") + b"\0\0\0\0"
            count = len(ids) // 4
            first = (count - 1) % length + 1
            bounds = [0, *range(first, count + 1, length)]
            rows += [(doc_id, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
        names = [column.split()[0] for column in PIECES.split(", ")]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048) -> DataFrame:
    """Each document's ids, closed by id 0, in pieces of at most ``length`` ids.

    Only longer documents are cut, and only their first piece may be shorter. ``ids`` holds
    little-endian unsigned 32-bit numbers. Null and empty texts have the closing id alone. All
    executors must reach the tokenizer file.
    """
    return tables.identified(docs).mapInArrow(partial(_pieces, path=tokenizer_path, length=length), PIECES)
