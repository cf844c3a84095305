"""Token alignment against whole-text encoding and a plain statement of groups and counts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import sentencepiece
from tokenizers import Tokenizer

from carrack.llm import tokenlinks

TEXTS = [
    "Plain words, twice. Plain words!", "é ü\n\nñandú  two  blanks \n next\tline\r\n end ", " ", "  lead", "\n", "a", None, "",
    "has ▁ inside", "<|endoftext|> and <0x0A> </s>", "x" * 3000, "漢字かな交じり文 and 🙂 " * 3, "tail    x", "();\r\n {\r",
    "Plain words, twice. Plain words!",
]


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    if not text:
        return []
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    pieces = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if b"".join(pieces) != (" " + text).encode():
        return []
    table = tokenlinks._byte_alphabet()
    a_ends = list(accumulate(len([table[c] for c in a.id_to_token(i)]) for i in a_ids))
    b_ends = list(accumulate(map(len, pieces)))
    common = sorted(set(a_ends) & set(b_ends))
    within = lambda ids, ends, low, high: [i for i, end in zip(ids, ends, strict=True) if low < end <= high]
    return [(within(a_ids, a_ends, low, high), within(b_ids, b_ends, low, high)) for low, high in zip([0, *common], common, strict=False)]


def test_alignment_equals_whole_text_encoding(spark, monkeypatch):
    expected, docs = {}, defaultdict(set)
    groups = [plain_groups(text) for text in TEXTS]
    for row, own in enumerate(groups):
        for a, b in own:
            for pair in ((x, y) for x in a for y in b):
                docs[pair].add(row)
    highest: Counter = Counter()
    for (x, _), rows in docs.items():
        highest[x] = max(highest[x], len(rows))
    for row, own in enumerate(groups):
        links = [(x, y) for a, b in own for x in a for y in b]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        expected[row] = (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(links),
                         sum(len(docs[p]) == highest[p[0]] for p in links), sum(len(docs[p]) for p in links),
                         hashlib.sha256(written.encode()).hexdigest() if own else "")
    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    for limit in (500_000, 3):  # all pairs sent to the executors, and nearly all joined by a shuffle
        monkeypatch.setattr(tokenlinks, "BROADCAST_PAIRS", limit)
        found = {r.doc_id: tuple(r)[1:] for r in tokenlinks.alignment_report(table).collect()}
        assert found == expected
    assert tokenlinks.alignment_report(table.limit(0)).count() == 0


def test_groups_of_random_ends():
    rnd = random.Random(3)
    for _ in range(500):
        size = rnd.randint(1, 60)
        a, b = (sorted({*rnd.sample(range(1, size + 1), rnd.randint(1, size)), size}) for _ in range(2))
        cuts = []
        for first, end, other, other_end, single in tokenlinks.groups(a, b):
            assert not single or (a[first:end] == b[other:other_end])
            cuts += a[first:end] if single else [a[end - 1]]
        assert cuts == sorted(set(a) & set(b))


def test_long_group_counts_links_by_id():
    links = tokenlinks.linked_tokens([1] * 20 + [2], list(range(2, 43, 2)), [7] * 20 + [8], [*range(1, 40, 2), 42], 10)
    assert links.more == {17: 400, 18: 20, 27: 20, 28: 1} and links.n_groups == 1 and not links.pairs
