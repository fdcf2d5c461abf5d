"""Byte-level BPE ids of texts of any length, by reduction over a tree.

A text is halved until its parts are short. Each part is encoded by the
``tiktoken`` library, and neighbours are joined upwards. Where two parts meet,
a window around the boundary is encoded anew and grows until it begins and ends
at a place where every split of the text must begin a new match. From there on,
the ids on both sides stay as they are. Decoding joins bytes up the same tree.

A letter or other mark followed by a blank or a line feed is such a place: no
match of the split pattern has white space behind other characters. A match
longer than a part has no such place; its ids come from the library in one call.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from playmart.llm.arrow import slices, tokenizer_file

# How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Between these two characters a match always ends.
SURE_END = re.compile(r"(?<=\S)(?=[ \n])")
# These count as white space for Python alone.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a file with one base64 token and its rank on each line."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    return load_encoding(path)


class TreeEncoder:
    """Encodes a text part by part; ``leaf`` is the longest part in characters."""

    def __init__(self, bpe: tiktoken.Encoding, leaf: int = 16_384, window: int = 64):
        self.bpe, self.leaf, self.window = bpe, leaf, window

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, stop: int) -> list[int]:
        if stop - start <= self.leaf:
            return self.bpe.encode_ordinary(text[start:stop])
        middle = (start + stop) // 2
        return self._join(text, start, middle, stop, self._encode(text, start, middle), self._encode(text, middle, stop))

    def _join(self, text: str, start: int, middle: int, stop: int, left: list[int], right: list[int]) -> list[int]:
        """Ids of text[start:stop] from those of its two parts."""
        first = self._sure_end_before(text, start, middle)
        last = self._sure_end_after(text, middle, stop)
        # A part's ids from a sure end on are those of that stretch alone, so its
        # length tells how many ids the window replaces.
        keep = len(left) - len(self.bpe.encode_ordinary(text[first:middle]))
        skip = len(self.bpe.encode_ordinary(text[middle:last]))
        return left[:keep] + self.bpe.encode_ordinary(text[first:last]) + right[skip:]

    def _sure_end_before(self, text: str, start: int, middle: int) -> int:
        size = self.window
        while middle - size > start:
            found = [x.start() for x in SURE_END.finditer(text, middle - size, middle)]
            # At the very boundary a part cannot see what follows, so its last match may still change.
            if found := [x for x in found if x < middle and text[x - 1] not in SEPARATORS]:
                return found[-1]
            size *= 2
        return start

    def _sure_end_after(self, text: str, middle: int, stop: int) -> int:
        size = self.window
        while middle + size < stop:
            for found in SURE_END.finditer(text, middle + 1, middle + size):
                if text[found.start() - 1] not in SEPARATORS:
                    return found.start()
            size *= 2
        return stop

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf:
            return self.bpe.decode_bytes(ids)
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """id and ids (unsigned 32-bit, little-endian) of every document; a missing or empty text has no ids.

    Rows that share an identifier are encoded one by one. Other columns are not read.
    """
    path = vocabulary or tokenizer_file("byte_bpe_multi_50k.tiktoken", None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(encoding(path))
        for batch in slices(batches, "text"):
            ids = [np.array(encoder.encode(x or ""), "<u4").tobytes() for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(ids, pa.binary())], ["id", "ids"])

    return docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")).mapInArrow(run, "id long, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """id, n_tokens, ids_sha256 and the decoded bytes' decoded_sha256 for rows of id and ids."""
    path = vocabulary or tokenizer_file("byte_bpe_multi_50k.tiktoken", None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(encoding(path))
        for batch in slices(batches, "ids"):
            ids = batch["ids"].to_pylist()
            texts = [encoder.decode(np.frombuffer(x, "<u4").tolist()) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                    pa.array([hashlib.sha256(x).hexdigest() for x in texts]),
                ],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return encoded.mapInArrow(run, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
