"""Fast token ids from ``tokenizers`` vocabulary files.

``text_encoder`` picks one of two encoders that give the library's own ids as
little-endian unsigned 32-bit integers. Both leave out that the library
tracks where each character of a text went, which takes most of its time.

* A byte-level vocabulary whose ids follow the order of its merges is a table of
  ranks, by which ``tiktoken`` merges.
* A vocabulary that drops white space encodes each word by itself, so the ids of a
  word are worked out once and then remembered.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# What a byte-level pre-tokeniser without a pattern of its own splits by.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space beyond ASCII's own, separators that count as such for some, and a letter whose lower case is two characters.
RARE = r"[\x00\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}İ]"
# Signs between a letter and white space are a match of their own in every pattern for words.
SIGNS_AFTER_WORD = r"(\pL)([!-/:-@\[-`{-~]+)\s"


def byte_letters() -> dict[int, str]:
    """The visible character that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [x for x in range(256) if x not in own]
    return {x: chr(x) for x in own} | {x: chr(256 + i) for i, x in enumerate(rest)}


def library_encoder(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    return whole


class ByteEncoder:
    """Merges bytes by rank."""

    def __init__(self, model: dict):
        letters = {x: byte for byte, x in byte_letters().items()}
        merged = ["".join(x.split(" ") if isinstance(x, str) else x) for x in model["merges"]]
        ids = [model["vocab"][x] for x in merged]
        if ids != sorted(ids):
            raise ValueError("the ids do not follow the order of the merges")
        known = [x for x in model["vocab"] if len(x) == 1] + merged
        ranks = {bytes(letters[c] for c in x): model["vocab"][x] for x in known}
        self.bpe = tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: pa.Array) -> list[bytes]:
        return [array("I", self.bpe.encode_ordinary(x or "")).tobytes() for x in texts.to_pylist()]


class WordEncoder:
    """Encodes words, remembering up to ``most`` of them."""

    def __init__(self, whole, parts: dict, most: int = 800_000):
        from tokenizers import Tokenizer

        self.whole, self.model = whole, Tokenizer(whole.model)
        self.pattern = next(regex.compile(x["pattern"]["Regex"]) for x in parts["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.letters, self.most = byte_letters(), most
        self.known: dict[str, bytes] = {}

    def _matches(self, word: str) -> list[str]:
        """What the pattern makes of a word: lower case, composed letters."""
        if word.isascii() and word.isalpha():
            return [word.lower()]
        word = unicodedata.normalize("NFC", word)
        # Letter by letter, as the form of a letter may depend on its place in the word.
        return self.pattern.findall("".join(map(str.lower, word)))

    def _learn(self, words: list[str]) -> None:
        if len(self.known) > self.most:
            self.known.clear()
        new = [x for x in words if x not in self.known]
        for at in range(0, len(new), 50_000):
            part = new[at : at + 50_000]
            matches = [self._matches(x) for x in part]
            unknown = list(set(chain.from_iterable(matches)).difference(self.known))
            letters = [x if x.isascii() else x.encode().decode("latin-1").translate(self.letters) for x in unknown]
            found = self.model.encode_batch_fast(letters, add_special_tokens=False)
            self.known.update((x, array("I", y.ids).tobytes()) for x, y in zip(unknown, found))
            self.known.update((word, b"".join([self.known[y] for y in x])) for word, x in zip(part, matches) if x != [word])

    def encode(self, texts: pa.Array) -> list[bytes]:
        texts = pc.fill_null(texts, "")
        rare = pc.match_substring_regex(texts, RARE)
        plain = pc.replace_substring_regex(pc.if_else(rare, "", texts), SIGNS_AFTER_WORD, r"\1 \2 ")
        words = pc.ascii_split_whitespace(plain)
        counts = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn(distinct)
        # Taking the ids of all words in order lays those of each text side by side.
        ids = pa.array([self.known[x] for x in distinct], pa.large_binary()).take(coded.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[counts].tolist() if len(ids) else [0] * len(counts)
        data = memoryview(data or b"")
        found = [data[first:last].tobytes() for first, last in zip(ends, ends[1:])]
        for row in np.flatnonzero(rare.to_numpy(zero_copy_only=False)).tolist():
            found[row] = array("I", self.whole.encode(texts[row].as_py(), add_special_tokens=False).ids).tobytes()
        return found


@lru_cache(maxsize=2)
def text_encoder(path: str) -> ByteEncoder | WordEncoder:
    """The encoder of this Python worker; it stays for the worker's next tasks."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    return ByteEncoder(parts["model"]) if parts["normalizer"] is None else WordEncoder(library_encoder(path), parts)
