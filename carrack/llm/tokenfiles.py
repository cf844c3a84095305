"""Token ids on disk: one zstandard frame per document under a shared dictionary.

A folder holds two Parquet tables.  ``dictionary`` has the trained dictionary and its SHA-256.  ``blocks`` has runs
of documents in ascending doc_id order: their ids, token counts, frame offsets, the frames themselves and the
dictionary's hash.  The shared dictionary lets even short documents compress well on their own, and the
offsets let a reader decompress one document without its neighbours.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrack.llm.tokens import WordEncoder, tokenizer_file

END_ID = 1
DICTIONARY_BYTES = 64 * 1024
SAMPLE_DOCS, SAMPLE_CHARS = 1000, 8000  # texts the dictionary is trained on
BLOCK_BYTES, BLOCK_DOCS = 1 << 20, 1000

_BLOCKS = ("shard int, block int, doc_ids array<{id}>, n_tokens array<long>, offsets array<long>, "
           "id_bytes int, frames binary, dictionary_hash string")


def train_dictionary(docs: DataFrame, definition: str) -> bytes:
    """A zstandard dictionary from the serialised ids of about ``SAMPLE_DOCS`` documents, chosen by hash."""
    total = max(1, docs.count())
    share = max(1, min(1_000_000, SAMPLE_DOCS * 1_000_000 // total))
    rows = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share).select(
        F.substring("text", 1, SAMPLE_CHARS).alias("text")).limit(2 * SAMPLE_DOCS).collect()
    encoder = WordEncoder.of(definition)
    samples = [encoder.serialised(encoder.ids(r.text, END_ID)) for r in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the samples themselves are the dictionary
        return (b"\0" * 8 + b"".join(samples))[-DICTIONARY_BYTES:]


def _write(definition: str, dictionary: bytes):
    digest = hashlib.sha256(dictionary).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard = WordEncoder.of(definition), TaskContext.get().partitionId()
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        block, ids, counts, frames = 0, [], [], []

        def full() -> pd.DataFrame:
            ends = np.cumsum([0, *map(len, frames)]).tolist()
            return pd.DataFrame([(shard, block, ids, counts, ends, encoder.id_bytes, b"".join(frames), digest)], columns=[
                "shard", "block", "doc_ids", "n_tokens", "offsets", "id_bytes", "frames", "dictionary_hash"])

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("object"), batch["text"], strict=True):
                tokens = encoder.ids(text, END_ID)
                frames.append(packer.compress(encoder.serialised(tokens)))
                ids.append(None if pd.isna(doc_id) else doc_id)
                counts.append(len(tokens))
                size += len(frames[-1])
                if size >= BLOCK_BYTES or len(ids) >= BLOCK_DOCS:
                    yield full()
                    block, size, ids, counts, frames = block + 1, 0, [], [], []
        if ids:
            yield full()
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write the ids of every whole text of ``docs`` (doc_id, text), each ended by id 1, to a new folder.

    Null and empty texts have the end id alone.  Null doc_ids come first; rows with equal ids all stay.
    """
    definition = tokenizer_file(tokenizer)
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    dictionary = train_dictionary(docs, definition)
    spark = docs.sparkSession
    spark.createDataFrame([(hashlib.sha256(dictionary).hexdigest(), bytearray(dictionary))],
                          "dictionary_hash string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    # the text's hash splits rows that share one doc_id
    ordered = docs.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    ordered.mapInPandas(_write(definition, dictionary), _BLOCKS.format(id=kind)).write.parquet(f"{path}/blocks")


def _dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(row["dictionary"]).hexdigest() != row["dictionary_hash"]:
        raise ValueError(f"the dictionary of {path} is damaged")
    return row["dictionary_hash"], bytes(row["dictionary"])


def _read(digest: str, dictionary: bytes):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.dictionary_hash != digest:
                    raise ValueError("a block was written with another dictionary")
                rows, start = [], row.before
                for doc_id, a, b in zip(row.doc_ids, row.offsets[:-1], row.offsets[1:], strict=True):
                    ids = np.frombuffer(opener.decompress(row.frames[a:b]), dtype=f"<u{row.id_bytes}").astype("<u4")
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), ids.tobytes()))
                    start += len(ids)
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32", "ids"]).convert_dtypes(
                    convert_string=False, convert_floating=False)
    return run


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and ids
    (little-endian unsigned 32-bit integers)."""
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("shard", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))  # one row per writing task
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (sizes.withColumn("inside", F.coalesce(F.sum("n").over(within), F.lit(0))).join(first, "shard")
              .select("shard", "block", (F.col("first") + F.col("inside")).alias("before")))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.join(before, ["shard", "block"]).mapInPandas(
        _read(*_dictionary(spark, path)), f"doc_id {kind}, start long, n_tokens long, ids_crc32 long, ids binary")


def read_document(spark: SparkSession, path: str, doc_id) -> list[np.ndarray]:
    """The ids of one document, read from its own frame (one array per row that had the doc_id)."""
    place = F.filter(F.transform("doc_ids", lambda d, i: F.when(d == doc_id, i)), lambda i: i.isNotNull())
    frame = lambda i: F.substring(F.col("frames"), (F.get("offsets", i) + 1).cast("int"),
                                  (F.get("offsets", i + 1) - F.get("offsets", i)).cast("int"))
    rows = (spark.read.parquet(f"{path}/blocks").where(F.array_contains("doc_ids", doc_id))
            .select("id_bytes", F.explode(F.transform(place, frame)).alias("frame")).collect())
    opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(_dictionary(spark, path)[1]))
    return [np.frombuffer(opener.decompress(bytes(r["frame"])), dtype=f"<u{r['id_bytes']}") for r in rows]
