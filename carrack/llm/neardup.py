"""Near-duplicate documents by a chosen-path set similarity join.

Each document is the set of its word shingles.  Independent trees branch the
documents by selected minwise tokens: two documents stay together in a branch
with a chance equal to their similarity, so similar ones meet again and again
while unrelated ones part after a branching or two.  Documents that meet in a
node are compared on their full shingle sets:

* first every node compares its members with one pivot, which already joins most
  of a large group of copies at a cost in proportion to its size;
* nodes whose members are not yet all connected are compared exhaustively when they are
  small, by one task each, and otherwise compared with one more pivot and branched further.

A pair at the similarity threshold ``t`` shares one four-token path with a chance of
``t**4``; eighteen trees miss it with a chance of ``(1 - t**4)**18``, below 1e-5 at 0.85
and below 3e-4 at 0.8.  Further branching selects two tokens a node.  A pair then stays together in
more branches than it is parted in, so these bounds hold however deep a large group has to be split.  They
include the pairs, at most one in a million, that too few equal tokens keep from a full comparison.

Groups of documents with equal sets enter the trees as one, so exact copies never
form pairs.  Set and document identities in the trees are 64-bit hashes.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrack.llm.common import saved
from carrack.llm.shingles import shingle_set

TREES = 18
FIRST_TOKENS = 4  # tokens selected before members are first counted
TOKENS = TREES * FIRST_TOKENS + 32  # the rest serves further branching
# Size up to which a node is compared exhaustively, by one task: members, and shingles of all of them.
SMALL_NODE, SMALL_NODE_SHINGLES = 4000, 4_000_000
STEPS = 3  # tokens selected between two comparisons of a large node

_FACTORS = np.random.default_rng(7).integers(1, 2**63, TOKENS, dtype=np.uint64) | np.uint64(1)


def _set_id(shingles: np.ndarray) -> int:
    """A hash of the whole set: the wrapped sum of its re-mixed members."""
    mixed = (shingles ^ (shingles >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return int((mixed * mixed + mixed).sum(dtype=np.uint64).view(np.int64))


def _minwise(shingles: np.ndarray) -> bytes:
    """The minwise token of every hash function, 4 bytes each."""
    best = np.full(TOKENS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 512):
        np.minimum(best, (shingles[at : at + 512, None] * _FACTORS).min(axis=0), out=best)
    return (best >> np.uint64(32)).astype("<u4").tobytes()


def _describe(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"),
                "n_shingles": [len(s) for s in sets],
                "set_id": pd.array([_set_id(s) if len(s) else None for s in sets], dtype="Int64"),
                "tokens": [_minwise(s) if len(s) else None for s in sets],
                "text_key": batch["text_key"].astype("Int64"),
            })
    return run


def _full_sets(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                sets = [shingle_set(text, width) for text in batch["text"][at : at + 200]]
                sets = [s for s in sets if len(s)]
                yield pd.DataFrame({"set_id": pd.Series([_set_id(s) for s in sets], dtype="int64"),
                                    "shingles": [s.view(np.int64) for s in sets]})
    return run


def _token(position):
    """The minwise token at a position given as a number or a column."""
    return F.substring(F.col("tokens"), position * 4 + 1, F.lit(4))


def _first_nodes(sets: DataFrame) -> DataFrame:
    """(node, set_id) of every tree after the first selected tokens, nodes of one member dropped."""
    paths = [
        F.xxhash64(F.lit(tree), *[_token(F.lit(tree * FIRST_TOKENS + k)) for k in range(FIRST_TOKENS)])
        for tree in range(TREES)
    ]
    members = sets.select("set_id", "n_shingles", F.explode(F.array(*paths)).alias("node"))
    shared = members.groupBy("node").count().where("count > 1").select("node")
    return members.join(shared, "node")


def _branch(members: DataFrame, tokens: DataFrame, depth: int) -> DataFrame:
    """Members moved down their trees by ``STEPS`` selected tokens, into two branches at each."""
    def child(node: Column, *salt: int) -> Column:
        position = F.pmod(F.xxhash64(node, *map(F.lit, salt)), F.lit(TOKENS)).cast("int")
        return F.xxhash64(node, F.lit(salt[-1]), _token(position))

    moved = members.join(tokens, "set_id")
    for step in range(STEPS):
        moved = moved.select("set_id", "n_shingles", "tokens", F.explode(F.array(*[
            child(F.col("node"), depth, step, branch) for branch in range(2)])).alias("node"))
    return moved.select("set_id", "n_shingles", "node")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    near = (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right")), "b"))
    small, large = F.least(F.size("left"), F.size("right")), F.greatest(F.size("left"), F.size("right"))
    both = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - both
    return (near.where(small * 100 >= large * percent).where(both * 100 >= union * percent)
            .select("a", "b").distinct())


def fewest_equal(share: float, count: int) -> int:
    """Equal tokens out of ``count`` that a pair of this similarity falls short of at most once in a million."""
    chance, fewest = (1 - share) ** count, 0
    while chance <= 1e-6:
        fewest += 1
        chance += math.comb(count, fewest) * share**fewest * (1 - share) ** (count - fewest)
    return fewest


def node_links(ids: np.ndarray, groups: np.ndarray, tokens: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect a node's groups: every two members of different groups are compared, until
    their groups are one.

    Equal minwise tokens estimate the similarity; pairs with fewer than ``fewest_equal`` are not compared in full."""
    sizes = np.array([len(s) for s in sets])
    names, groups, counts = np.unique(groups, return_inverse=True, return_counts=True)
    order = np.argsort(counts[groups], kind="stable")  # the largest group last: it need not be compared with itself
    groups, tokens, sizes = groups[order], tokens[order], sizes[order]
    least = fewest_equal(percent / 100, tokens.shape[1])
    links = []
    for v in range(len(ids)):
        rest = np.flatnonzero(groups[v + 1 :] != groups[v]) + v + 1
        rest = rest[np.minimum(sizes[rest], sizes[v]) * 100 >= np.maximum(sizes[rest], sizes[v]) * percent]
        if not len(rest):
            continue
        same = (tokens[rest] == tokens[v]).sum(axis=1)
        for u in rest[same >= least][np.argsort(-same[same >= least], kind="stable")]:
            if groups[u] == groups[v]:
                continue
            both = len(np.intersect1d(sets[order[v]], sets[order[u]], assume_unique=True))
            if both * 100 >= (sizes[v] + sizes[u] - both) * percent:
                links.append((int(ids[order[v]]), int(ids[order[u]])))
                groups[groups == groups[u]] = groups[v]
    return links


def _compare_nodes(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: pd.DataFrame | None = None  # the last node may go on in the next batch
        for batch in itertools.chain(batches, [None]):
            rows = held if batch is None else batch if held is None else pd.concat([held, batch], ignore_index=True)
            if rows is None or not len(rows):
                continue
            nodes = rows["node"].to_numpy()
            bounds = [0, *(np.flatnonzero(nodes[1:] != nodes[:-1]) + 1), len(nodes)]
            if batch is not None:
                held = rows.iloc[bounds[-2] :].reset_index(drop=True)
                bounds.pop()
            ids, labels = rows["set_id"].to_numpy(), rows["label"].to_numpy()
            links = []
            for a, b in itertools.pairwise(bounds):
                tokens = np.frombuffer(b"".join(rows["tokens"][a:b]), dtype="<u4").reshape(b - a, -1).astype(np.uint8)
                links += node_links(ids[a:b], labels[a:b], tokens, list(rows["shingles"][a:b]), percent)
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def connected(edges: DataFrame) -> DataFrame:
    """(v, root) for every vertex of the edges (a, b): the smallest vertex it reaches.

    Each step takes the smallest label among a vertex and its neighbours, then the
    label of that label, so the number of steps grows with the logarithm of the longest
    path."""
    both = saved(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = both.groupBy(F.col("a").alias("v")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
    labels = saved(labels, "labels")
    while True:
        heard = both.join(labels, both["b"] == labels["v"]).select(F.col("a").alias("v"), "root")
        lower = heard.union(labels).groupBy("v").agg(F.min("root").alias("root"))
        jump = labels.select(F.col("v").alias("root"), F.col("root").alias("beyond"))
        lower = lower.join(jump, "root", "left").select("v", F.least("root", "beyond").alias("root"))
        old = labels.withColumnRenamed("root", "old")
        after = saved(lower.join(old, "v"), "labels")
        labels = after.select("v", "root")
        if after.where("root != old").isEmpty():
            return labels


def _merge(groups: DataFrame | None, links: DataFrame) -> DataFrame | None:
    """Group labels (set_id, label) after adding links; sets without a link have no row."""
    if groups is None:
        if links.isEmpty():
            return None
        return connected(links).select(F.col("v").alias("set_id"), F.col("root").alias("label"))
    for end in ("a", "b"):
        known = groups.select(F.col("set_id").alias(end), "label")
        links = (links.join(known, end, "left").withColumn(end, F.coalesce("label", end)).drop("label"))
    links = saved(links.where("a != b").distinct(), "links")
    if links.isEmpty():
        return groups
    roots = connected(links)
    moved = groups.join(roots, groups["label"] == roots["v"], "left").select(
        "set_id", F.coalesce("root", "label").alias("label"))
    fresh = roots.select(F.col("v").alias("set_id"), F.col("root").alias("label"))
    return saved(moved.union(fresh).groupBy("set_id").agg(F.min("label").alias("label")), "groups")


def _search(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame | None:
    """Connect the sets of the given nodes; (set_id, label), or None without any link."""
    percent = round(similarity * 100)
    groups, depth = None, 0
    while True:
        if groups is None:
            labelled = members.withColumn("label", F.col("set_id"))
        else:
            labelled = members.join(groups, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
        labelled = saved(labelled, "members")
        # the pivot comes from the node's smallest group: the others are more likely done
        nodes = (labelled.groupBy("node", "label")
                 .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"), F.min("set_id").alias("first"))
                 .groupBy("node").agg(F.sum("n").alias("members"), F.sum("shingles").alias("weight"),
                                      F.count("*").alias("labels"), F.min(F.struct("n", "first", "label")).alias("pivot"))
                 .where("labels > 1"))
        open_nodes = saved(labelled.join(nodes, "node"), "nodes")
        if open_nodes.isEmpty():
            return groups
        large, links = open_nodes, None
        if depth:
            fits = (F.col("members") <= SMALL_NODE) & (F.col("weight") <= SMALL_NODE_SHINGLES)
            small = open_nodes.where(fits).select("node", "set_id", "label").join(sets, "set_id")
            links = (small.select("node", "set_id", "label", "tokens", "shingles").repartition("node")
                     .sortWithinPartitions("node").mapInPandas(_compare_nodes(percent), "a long, b long").distinct())
            large = open_nodes.where(~fits)
        pairs = large.where("label != pivot.label").select(
            F.least("set_id", "pivot.first").alias("a"), F.greatest("set_id", "pivot.first").alias("b")).distinct()
        stars = _links(pairs, sets, percent)
        groups = _merge(groups, saved(stars if links is None else stars.union(links), "links"))
        members = large.select("node", "set_id", "n_shingles")
        if depth:
            members = _branch(large.where("set_id != pivot.first").select("node", "set_id", "n_shingles"),
                              sets.select("set_id", "tokens"), depth)
        depth += 1


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept, and
    text_key (xxhash64 of the text), which tells rows of one doc_id apart.

    Documents are linked when the Jaccard similarity of their distinct ``width``-word
    shingles is at least ``similarity`` (whole per cents); a component is everything that links reach,
    named by its smallest doc_id, and that document is the one kept.  A text with fewer words is one shingle.
    Null, empty and blank texts have no shingles and link with nothing, so they are kept.
    Rows that repeat a doc_id with another text are separate members of their components.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = saved(docs.withColumn("text_key", F.xxhash64("text")).mapInPandas(
        _describe(width), "doc_id long, n_shingles long, set_id long, tokens binary, text_key long"), "described")
    first = described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    distinct = described.join(first, ["set_id", "doc_id"], "left_semi").select("set_id", "n_shingles", "tokens")
    members = saved(_first_nodes(distinct).distinct(), "first-nodes")

    met = members.select("set_id").distinct()
    wanted = first.join(met, "set_id", "left_semi").select("doc_id").distinct()
    texts = docs.join(wanted, "doc_id", "left_semi")
    full = texts.mapInPandas(_full_sets(width), "set_id long, shingles array<long>")
    sets = saved(full.join(distinct.drop("n_shingles").join(met, "set_id", "left_semi"), "set_id").dropDuplicates(["set_id"]), "sets")

    groups = _search(members, sets, similarity)
    rows = described.select("doc_id", "n_shingles", "set_id", "text_key")
    if groups is None:
        labelled = rows.withColumn("label", F.col("set_id"))
    else:
        labelled = rows.join(groups, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    names = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(names, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"), "text_key")


def drop_near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, any others), one of each group of near-duplicates.

    Of a group the smallest doc_id stays, null last.  Rows count by doc_id and text together, so a doc_id may be null or
    repeat; of rows that agree in both, one stays.  Rows without words are not near anything, but their repetitions go
    too.  Survivors are chosen on 64-bit row keys alone; the texts move once at most.
    """
    missing = F.lit("\x00")
    key = F.xxhash64(F.coalesce(F.col("row.doc_id").cast("string"), missing), F.coalesce(F.col("row.text").cast("string"), missing))
    keyed = docs.select(F.struct("*").alias("row")).withColumn("key", key)
    ids = keyed.groupBy("key").agg(F.first("row.doc_id").alias("doc_id"), F.count("*").alias("copies"))
    ids = saved(ids, "row-keys")
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"), width, similarity).select(
        F.col("doc_id").alias("key"), "component_id").distinct()
    groups = saved(groups.join(ids, "key"), "row-groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("key"))
    left = keyed.join(groups.join(first, "key", "left_anti").select("key"), "key", "left_anti")
    if not ids.where("copies > 1").isEmpty():
        order = Window.partitionBy("key").orderBy("key")
        left = left.withColumn("copy", F.row_number().over(order)).where("copy = 1")
    return left.select("row.*")
