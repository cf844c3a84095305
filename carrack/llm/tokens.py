"""Tokenising whole texts with a public tokenizer file, word by word.

The tokenizer splits at white space before it merges, so a text's ids are its words'
ids in a row.  Each Python worker remembers the words it has seen, which makes common
text several times cheaper than encoding every text anew.
"""

from __future__ import annotations

import os
from array import array

import numpy as np

REMEMBERED_WORDS = 1_200_000  # about 200 MB; the memory is emptied once it holds more
LONGEST_REMEMBERED = 48

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_encoders: dict[int, "WordEncoder"] = {}


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer's JSON; the default file lies in the folder TOKENIZER_DIR names.

    It is read where the job starts and travels with the tasks, so executors need no copy."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


class _Words(dict):
    """Serialised ids of every word looked up, encoded when first met."""

    def __init__(self, tokenizer):
        super().__init__({"": b""})
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        if word[-1] in ",." and word[-2:-1].isalnum():  # a mark after a letter or digit is a token of its own
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids


class WordEncoder:
    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.lowers = '"Lowercase"' in definition
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.known = _Words(self.tokenizer)

    @classmethod
    def of(cls, definition: str) -> "WordEncoder":
        """This worker's encoder for the tokenizer."""
        key = hash(definition)
        if key not in _encoders:
            _encoders[key] = cls(definition)
        return _encoders[key]

    def ids(self, text: str | None, end_id: int) -> np.ndarray:
        """Token ids of the whole text and the end id, as unsigned 32-bit integers."""
        text = text or ""
        if self.lowers and "<|" not in text:  # special tokens keep their case
            text = text.encode("utf-8", "replace").translate(_LOWER).decode()
        if len(self.known) > REMEMBERED_WORDS:
            self.known = _Words(self.tokenizer)
        words = text.replace("\n", " ").replace("\t", " ").split(" ")
        joined = b"".join(map(self.known.__getitem__, words))
        return np.append(np.frombuffer(joined, dtype="<u4"), np.uint32(end_id)).astype("<u4")

    def serialised(self, ids: np.ndarray) -> bytes:
        """Little-endian unsigned integers of ``id_bytes`` bytes."""
        return ids.astype(f"<u{self.id_bytes}").tobytes()
