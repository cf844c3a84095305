"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers cut the same bytes, so their tokens are compared by where they end.  Where a token of either ends at
one place, a group of tokens closes.  Most groups lie in stretches in which both tokenizers cut alike; there the two
arrays of ends are equal at a fixed index shift.  Such a stretch is jumped by comparing slices of doubling length.  A
group that is cut differently is resolved token by token, which gives the shift of the next stretch.

Tokens of one group are linked, and links are counted over the corpus by the number of documents that hold them: the
most frequent partner of a token is its best counterpart in the other vocabulary.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrack.llm.common import saved
from carrack.llm.tokens import tokenizer_file

REMEMBERED = 600_000  # parts of texts a worker keeps the links of, about 250 MB
LONGEST_REMEMBERED = 40
BROADCAST_PAIRS = 500_000  # pairs sent to every executor, about 25 MB; rarer ones are joined by a shuffle
ROWS_AT_ONCE = 200

# A text is aligned in parts: no token goes on over a blank or line end after another character, so parts are
# independent, and one met before needs no second alignment.
_PARTS = re.compile(r"(?<=\S)(?=[ \n])")
_workers: dict[int, "TokenPair"] = {}


def _byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes with: printable ones stand for themselves, the others
    follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Links(NamedTuple):
    """How two token sequences over the same bytes are linked."""

    n_a: int
    n_b: int
    n_groups: int
    written: str  # a1,a2|b1;a3|b2,b3
    pairs: list[int]  # a * (size of B) + b for every link
    more: Counter | None  # the same for long groups, with the number of links


class TokenPair:
    """A byte-level tokenizer (A) and a piece tokenizer with byte fallback (B), with the bytes of their tokens."""

    def __init__(self, definition: str, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        alphabet = _byte_alphabet()
        self.a_bytes = {i: bytes(map(alphabet.__getitem__, t)) if set(t) <= alphabet.keys() else t.encode()
                        for t, i in self.a.get_vocab().items()}
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.blank = [self.b.piece_to_id("▁")]
        self.known: dict[str, Links | None] = {}

    @classmethod
    def of(cls, definition: str, model: bytes) -> "TokenPair":
        """This worker's pair for the two tokenizers."""
        key = hash((definition, model))
        if key not in _workers:
            _workers[key] = cls(definition, model)
        return _workers[key]

    def tokens(self, parts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids of A and of B for parts that start with a blank or line end."""
        a = self.a.encode_batch_fast(parts, add_special_tokens=False)
        # B puts a blank before a text itself; before a line end it is a token of its own
        b = self.b.encode([part[1:] if part[0] == " " else part for part in parts], num_threads=1)
        for part, encoded, b_ids in zip(parts, a, b, strict=True):
            yield encoded.ids, self.blank if part == " " else b_ids if part[0] == " " else b_ids[1:]

    def links(self, parts: set[str]) -> dict[str, Links | None]:
        """The links of every part not remembered; None where the tokens' bytes are not the part's own."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        fresh = [part for part in parts if part not in self.known]
        found = {}
        for part, (a_ids, b_ids) in zip(fresh, self.tokens(fresh), strict=True):
            a_parts, b_parts = [self.a_bytes[i] for i in a_ids], [self.b_bytes[i] for i in b_ids]
            same = b"".join(a_parts) == part.encode("utf-8", "replace") == b"".join(b_parts)
            found[part] = linked_tokens(a_ids, list(accumulate(map(len, a_parts))), b_ids,
                                        list(accumulate(map(len, b_parts))), len(self.b_bytes)) if same else None
        self.known.update((part, links) for part, links in found.items() if len(part) <= LONGEST_REMEMBERED)
        return found


def groups(a: list[int], b: list[int]) -> Iterator[tuple[int, int, int, int, bool]]:
    """Groups of two arrays of ends with the same last end: (first, end) in ``a`` and in ``b``, and whether this is a
    whole stretch of groups of one token each.

    A stretch is probed by slices of doubling length at the current shift, then by halves back to its exact end."""
    i, j, last = 0, 0, len(a)
    while i < last:
        start, step, growing = i, 1, True
        while step:
            if a[i : i + step] == b[j : j + step]:
                i, j = i + step, j + step
                if i >= last:
                    i, j = last, len(b)
                    break
                if growing:
                    step *= 2
                    continue
            growing = False
            step >>= 1
        if i > start:
            yield start, i, j - (i - start), j, True
        if i < last:
            first, other, x, y = i, j, a[i], b[j]
            while x != y:
                if x < y:
                    i += 1
                    x = a[i]
                else:
                    j += 1
                    y = b[j]
            i, j = i + 1, j + 1
            yield first, i, other, j, False


def linked_tokens(a_ids: list[int], a_ends: list[int], b_ids: list[int], b_ends: list[int], width: int) -> Links:
    """The links of two token sequences over the same bytes."""
    written: list[str] = []
    pairs: list[int] = []
    more = None
    for first, end, other, other_end, single in groups(a_ends, b_ends):
        left, right = a_ids[first:end], b_ids[other:other_end]
        if single:
            for x, y in zip(left, right, strict=True):
                written.append(f"{x}|{y}")
                pairs.append(x * width + y)
            continue
        written.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
        if len(left) * len(right) <= 64:
            pairs += [x * width + y for x in left for y in right]
        else:  # a long group repeats few ids
            more, right_counts = more or Counter(), Counter(right).items()
            for x, n in Counter(left).items():
                for y, m in right_counts:
                    more[x * width + y] += n * m
    return Links(len(a_ids), len(b_ids), len(written), ";".join(written), pairs, more)


def _describe(definition: str, model: bytes, code: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = TokenPair.of(definition, model)
        nothing = (0, 0, 0, 0, "", np.empty(0, code), np.empty(0, np.int64))
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.iloc[at : at + ROWS_AT_ONCE]
                cut = [_PARTS.split(" " + text) if text else [] for text in some["text"]]
                fresh = pair.links(set(chain.from_iterable(cut)))
                known = pair.known
                rows = []
                for parts in cut:
                    links = [known[p] if p in known else fresh[p] for p in parts]
                    if not parts or None in links:
                        rows.append(nothing)
                        continue
                    n_a, n_b, n_groups, written, pairs, more = zip(*links, strict=True)
                    counts = Counter(chain.from_iterable(pairs))
                    for extra in filter(None, more):
                        counts.update(extra)
                    times = np.fromiter(counts.values(), np.int64, len(counts))
                    rows.append((sum(n_a), sum(n_b), sum(n_groups), int(times.sum()),
                                 hashlib.sha256(";".join(written).encode()).hexdigest(), np.fromiter(counts, code, len(counts)), times))
                yield pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]).assign(
                    doc_id=some["doc_id"].to_numpy())
    return run


def align_tokenizers(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> tuple[DataFrame, DataFrame]:
    """How the tokens of two tokenizers are linked in ``docs`` (doc_id, text).

    Returns two tables.  The first has a row per row of ``docs``: row (a number of its own), doc_id, n_a, n_b, n_groups,
    n_links, groups_sha256, and the distinct links as arrays ``pairs`` and ``times``.  The second has a row per linked pair
    of ids: pair, a, b, n_docs (rows that hold it) and best (no other partner of ``a`` has more).

    ``byte_level`` is a tokenizers file with a byte-level vocabulary, ``pieces`` a sentencepiece model with byte fallback;
    by default files of the folder TOKENIZER_DIR.  Null and empty texts, and those that either tokenizer would
    change, have no tokens.  Repeated rows count each.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    definition = tokenizer_file(byte_level or os.path.join(folder, "byte_bpe_50k.json"))
    with open(pieces or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    both = TokenPair(definition, model)
    width = len(both.b_bytes)
    small = (max(both.a_bytes) + 1) * width < 2**31
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(
        _describe(definition, model, "int32" if small else "int64"),
        "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        f"pairs array<{'int' if small else 'long'}>, times array<long>, doc_id {kind}")
    rows = saved(described.withColumn("row", F.monotonically_increasing_id()), "token-links")
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    counts = saved(counts.select("pair", F.floor(F.col("pair") / width).alias("a"), F.pmod("pair", F.lit(width)).alias("b"), "n_docs"), "pairs")
    highest = counts.groupBy("a").agg(F.max("n_docs").alias("highest"))
    return rows, saved(counts.join(highest, "a").select("pair", "a", "b", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best")),
                       "pair-counts")


def _most_frequent(pairs: DataFrame) -> int:
    """The lowest power of two such that at most ``BROADCAST_PAIRS`` pairs are in so many documents."""
    sizes = {r["size"]: r["count"] for r in pairs.groupBy(F.floor(F.log2("n_docs")).alias("size")).count().collect()}
    least = max(sizes, default=0) + 1
    total = 0
    while least > 0 and total + sizes.get(least - 1, 0) <= BROADCAST_PAIRS:
        least -= 1
        total += sizes.get(least, 0)
    return 2**least


def alignment_report(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Per row of ``docs``: the counts and digest of ``align_tokenizers``, n_best (links to a best counterpart) and
    count_sum (the documents of every link's pair, added up)."""
    rows, pairs = align_tokenizers(docs, byte_level, pieces)
    frequent = F.col("n_docs") >= _most_frequent(pairs)
    links = rows.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    met = links.join(F.broadcast(pairs.where(frequent).select("pair", "n_docs", "best")), "pair", "left")
    rare = met.where("n_docs is null").select("row", "pair", "times").join(
        pairs.where(~frequent).select("pair", "n_docs", "best"), "pair")

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))

    sums = summed(met.where("n_docs is not null")).union(summed(rare)).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("pairs", "times").join(sums, "row", "left").select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
