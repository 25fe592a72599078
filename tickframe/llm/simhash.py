"""SimHash near-duplicates, found with multi-index hashing.

A fingerprint is cut into segments.  If two fingerprints differ in few bits, some segment
differs in at most one, or in none.  So each fingerprint is filed under its own segment
values and asks under those a flipped bit away; whoever meets is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.links import groups, meeting_cells, pairs_in_runs, spanning_links, whole_runs
from tickframe.session import freeze, shuffle_partitions
from tickframe.sources.tables import read_table

SHINGLE_WORDS, MOST_BITS, SEED = 4, 4, 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """64 bits as a signed number: each is set if most shingles' hashes have it set.

    Words end at ASCII white space; A-Z count as a-z.  Bytes suit both, as no other
    character has such bytes in UTF-8.  Without words the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[:max(1, len(words) - shingle + 1)], ends[min(shingle, len(words)) - 1:]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        spans = zip(starts[at:at + _CHUNK].tolist(), ends[at:at + _CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in spans], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view(np.int64)[0])


def _segment_keys(bits: Column, most_bits: int) -> Column:
    """Array of ``(key, asks)``: where a fingerprint is filed, and where it looks for others.

    With ``s`` segments and ``most_bits + 1 - s`` of them searched to one bit, the rest
    exactly, two fingerprints that meet nowhere differ in over ``most_bits`` bits.  Of two
    values one bit apart, the one with the bit unset asks, so each pair meets once.
    """
    segments = most_bits // 2 + 1
    near = most_bits + 1 - segments
    edges = [64 * i // segments for i in range(segments + 1)]
    keys = []
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        value = F.shiftrightunsigned(bits, low).bitwiseAND((1 << (high - low)) - 1) if segments > 1 else bits
        keys.append(F.struct(F.xxhash64(F.lit(i), value).alias("key"), F.lit(False).alias("asks")))
        for bit in range(high - low if i < near else 0):
            flag = (1 << bit) - (1 << 64 if bit == 63 else 0)
            asked = F.when(value.bitwiseAND(flag) == 0, F.xxhash64(F.lit(i), value.bitwiseOR(flag)))
            keys.append(F.struct(asked.alias("key"), F.lit(True).alias("asks")))
    return F.array(*keys)


def _bits_udf(shingle: int):
    @F.pandas_udf("bigint")
    def bits_of(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in text], dtype="int64")

    return bits_of


def _near_links(distinct: DataFrame, most_bits: int) -> DataFrame:
    """Links ``a, b`` that join all fingerprints at most ``most_bits`` apart.

    ``distinct`` has each of the ``bits`` once, with the number ``first`` that names it in links.
    """
    filed = (distinct.select("bits", "first", F.explode(_segment_keys(F.col("bits"), most_bits)).alias("k"))
             .select("bits", "first", "k.key", "k.asks").filter("key is not null"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in whole_runs(frames, "_cell"):
            bits, first = cell["bits"].to_numpy(), cell["first"].to_numpy()
            left, right = [], []
            for i, j in pairs_in_runs(cell["_cell"].to_numpy(), ~cell["asks"].to_numpy()):
                near = np.bitwise_count((bits[i] ^ bits[j]).view(np.uint64)) <= most_bits
                left.append(first[i[near]])
                right.append(first[j[near]])
            if left:
                a, b = spanning_links(np.concatenate(left), np.concatenate(right))
                yield pd.DataFrame({"a": a, "b": b})

    cells = meeting_cells(filed, "key", "bits").select("_cell", "asks", "bits", "first")
    return (cells.repartition(shuffle_partitions(distinct.sparkSession), "_cell").sortWithinPartitions("_cell", "asks")
             .mapInPandas(compare, "a bigint, b bigint"))

def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id, bits, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over fingerprints at
    most ``most_bits`` apart.  Texts without words have fingerprint 0 and link like others.
    Rows with the same ``doc_id`` are one document.  Rows without one take no part in links;
    their component is the one of their fingerprint, if it has any.
    """
    marked = freeze(docs.select("doc_id", _bits_udf(shingle)("text").alias("bits")))
    distinct = freeze(marked.filter("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("first")))
    # Rows that share an id but not a text belong together too: their fingerprints all link to one of them.
    firsts = marked.join(distinct, "bits").filter("doc_id is not null").select("doc_id", F.col("first").alias("a"))
    mixed = firsts.groupBy("doc_id").agg(F.min("a").alias("b"), F.max("a").alias("_top")).filter("b < _top").drop("_top")
    shared = firsts.join(mixed, "doc_id").filter("a != b").select("a", "b")
    found = groups(_near_links(distinct, most_bits).union(shared))
    classes = distinct.join(found, F.col("first") == F.col("node"), "left").select(
        F.col("bits").alias("_bits"), F.coalesce("smallest", "first").alias("component_id"))
    return marked.join(classes, F.col("bits") == F.col("_bits"), "left").select("doc_id", "bits", "component_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and group: ``doc_id, fingerprint, component_id``."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """One document per group of near-duplicates, the one with the smallest ``doc_id``.

    Only texts decide: rows that share an id but not a text are documents of their own.
    Documents without an id stay.
    """
    bits = _bits_udf(shingle)("text")
    marked = freeze(docs.filter("doc_id is not null").select("doc_id", bits.alias("bits")))
    # Fingerprints name themselves here, as two may have the same smallest id.
    distinct = freeze(marked.groupBy("bits").agg(F.min("doc_id").alias("_id")).withColumn("first", F.col("bits")))
    found = groups(_near_links(distinct, most_bits))
    kept = freeze(distinct.join(found, F.col("bits") == F.col("node"), "left").groupBy(F.coalesce("smallest", "bits"))
                  .agg(F.min(F.struct("_id", "bits")).alias("k")).select(F.col("k._id").alias("doc_id"), F.col("k.bits").alias("_bits")))
    repeated = freeze(marked.groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    dropped = marked.select("doc_id").distinct().join(kept, "doc_id", "left_anti")
    if repeated.isEmpty():
        return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    single = docs.join(dropped.union(repeated), "doc_id", "left_anti").select(*docs.columns)
    # Only rows with repeated ids are told apart by their fingerprints.
    again = docs.join(repeated, "doc_id", "left_semi").withColumn("_bits", bits)
    return single.union(again.join(kept, ["doc_id", "_bits"], "left_semi").dropDuplicates(["doc_id", "_bits"]).select(*docs.columns))
