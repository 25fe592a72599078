"""Token-id files that give back single documents.

A file holds one zstandard frame per document (its ids as little-endian 32-bit numbers), a
skippable frame with the document ids, and at the end a seek table in the public zstandard
seekable format: the sizes and a checksum of every frame.  A reader takes the table from the
end of the file, then fetches and decompresses only the frames it wants.  Plain zstandard
tools see one stream with all ids in order.

Documents are range-partitioned by id, so files and frames ascend by ``doc_id``.  A task
writes its file under a new name and reports it; only files that a finished task reported
are listed in the manifest, so repeated tasks leave no double documents.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from tickframe.session import scratch_path, shuffle_partitions
from tickframe.sources.tables import read_table

_END = (1).to_bytes(4, "little")  # the id 1 ends every document
NO_ID = -(1 << 63)  # stands for a missing doc_id in a file
_ID_FRAME, _TABLE_FRAME, _TABLE_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])
_FOOTER = struct.Struct("<IBI")
# Latin letters in UTF-8, and marks that form one run of their own behind a letter.
_LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+").match
_MARKS = re.compile(rb"[!\"#$%&()*+,\-./:;=?@\[\]^_`{}~]+").fullmatch
_CACHED_WORDS = 1_500_000
# Texts are encoded together up to about so many characters; each counts as `_DOCUMENT` more.
_AT_ONCE, _DOCUMENT = 16_000_000, 1_000


class WordEncoder:
    """Encode texts word by word with a tokenizer that never looks across white space.

    Each distinct word is given to the tokenizer once.  Most are Latin letters with some
    punctuation behind: the letters go to the tokenizer's model many at a time, as nothing in
    them needs normalising or cutting, and the pieces that end a word tell them apart.
    """

    def __init__(self, definition: str):
        self.tokenizer, self.letters = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        self.letters.normalizer = None
        self.letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        pieces = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(pieces.values()) + 1, bool)
        self.ends[[number for piece, number in pieces.items() if piece.endswith("</w>")]] = True
        self.words: dict[bytes, bytes] = {}

    def _ids(self, word: bytes) -> bytes:
        ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _learn_letters(self, words: list[bytes]) -> None:
        for at in range(0, len(words), 500):
            part = words[at:at + 500]
            text = b" ".join(part).decode().lower()
            ids = np.array(self.letters.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            ends = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
            pieces = map(ids.tobytes().__getitem__, map(slice, [0, *ends[:-1]], ends))
            self.words.update(zip(part, pieces, strict=True))

    def _learn(self, words: list[bytes]) -> None:
        letters, marked = set(), {}
        for word in words:
            found = _LETTERS(word)
            if not found:
                self.words[word] = self._ids(word)
                continue
            end = found.end()
            if end == len(word):
                letters.add(word)
            elif _MARKS(word, end):
                letters.add(word[:end])
                marked[word] = end
            else:
                self.words[word] = self._ids(word)
        self._learn_letters(list(letters - self.words.keys()))
        for word, end in marked.items():
            marks = word[end:]
            if marks not in self.words:
                self.words[marks] = self._ids(marks)
            self.words[word] = self.words[word[:end]] + self.words[marks]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit numbers; a null text has none.

        Arrow cuts the texts and numbers the different words, so each is looked up once a call.
        """
        whole = pa.array([(t or "").encode("utf-8", "replace") for t in texts], pa.large_binary()).cast(pa.large_string())
        # Lower case, as the vocabulary has it, unless a special token may be near.
        cut = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(whole, "<|"), whole, pc.ascii_lower(whole)))
        numbered = cut.flatten().dictionary_encode()
        words = numbered.dictionary.cast(pa.large_binary()).to_pylist()
        if len(self.words) > _CACHED_WORDS:
            self.words.clear()
        self.words[b""] = b""  # what white space at an end leaves
        known = list(map(self.words.get, words))
        new = [i for i, found in enumerate(known) if found is None]
        self._learn([words[i] for i in new])
        for i in new:
            known[i] = self.words[words[i]]
        ids = pa.array(known, pa.large_binary()).take(numbered.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.asarray(cut.offsets)]
        flat = memoryview(ids.buffers()[2] or b"")
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
            yield bytes(flat[start:end])


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; Spark also writes local ones with one slash."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


class FrameWriter:
    """Append documents to a stream; ``close`` adds document ids and seek table."""

    def __init__(self, stream):
        self.stream, self.pack = stream, zstandard.ZstdCompressor(level=1).compress
        self.entries, self.ids = [], []

    def add(self, doc_id: int, tokens: bytes) -> None:
        packed = self.pack(tokens)
        self.stream.write(packed)
        self.entries.append((len(packed), len(tokens), xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF))
        self.ids.append(doc_id)

    def close(self) -> None:
        ids = np.array(self.ids, "<i8").tobytes()
        self.stream.write(struct.pack("<II", _ID_FRAME, len(ids)) + ids)
        self.entries.append((len(ids) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        table = np.array(self.entries, _ENTRY).tobytes() + _FOOTER.pack(len(self.entries), 0x80, _TABLE_END)
        self.stream.write(struct.pack("<II", _TABLE_FRAME, len(table)) + table)
        self.stream.close()


class FrameReader:
    """Open a token file by its seek table and fetch documents by number."""

    def __init__(self, file):
        self.file, size = file, file.size()
        count, _, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != _TABLE_END:
            raise ValueError("no seek table at the end of the file")
        start = size - _FOOTER.size - count * _ENTRY.itemsize
        self.entries = np.frombuffer(file.read_at(count * _ENTRY.itemsize, start), _ENTRY)
        self.offsets = np.concatenate(([0], np.cumsum(self.entries["packed"], dtype=np.int64)))
        ids = file.read_at(int(self.entries["packed"][-1]) - 8, int(self.offsets[-2]) + 8)
        self.ids = np.frombuffer(ids, "<i8")
        self.unpack = zstandard.ZstdDecompressor().decompress

    def tokens(self, number: int) -> bytes:
        """The ids of one document as bytes, checked against the table."""
        size, check = int(self.entries["size"][number]), int(self.entries["check"][number])
        packed = self.file.read_at(int(self.entries["packed"][number]), int(self.offsets[number]))
        found = self.unpack(packed, max_output_size=size)
        if len(found) != size or xxhash.xxh64_intdigest(found) & 0xFFFFFFFF != check:
            raise ValueError(f"document {number} is damaged")
        return found


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str) -> None:
    """Encode ``text``, append the end id, and write all documents to a new ``folder``.

    Null texts count as empty: they get the end id alone.  Rows without a ``doc_id`` come
    first; repeated rows are written as often as they occur.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer, tokens = _encoder(definition.value), None, 0
        for frame in frames:
            if writer is None and len(frame):
                store, path = _store(folder)
                name = f"ids-{uuid.uuid4().hex}.zst"
                store.create_dir(path, recursive=True)
                writer = FrameWriter(store.open_output_stream(f"{path}/{name}", compression=None))
            ids, texts = frame["doc_id"].tolist(), frame["text"].tolist()
            share = np.cumsum([len(t or "") + _DOCUMENT for t in texts], dtype=np.int64) // _AT_ONCE
            starts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), len(ids)]
            for at, end in zip(starts[:-1], starts[1:]):
                for doc_id, found in zip(ids[at:end], encoder.encode(texts[at:end])):
                    writer.add(doc_id, found + _END)
                    tokens += len(found) // 4 + 1
        if writer:
            writer.close()
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "file": [name],
                                "documents": [len(writer.ids)], "tokens": [tokens]})

    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    ranged = rows.repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    ranged.mapInPandas(write, "part int, file string, documents bigint, tokens bigint").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder: ``doc_id, start, ids`` (ids as little-endian bytes).

    ``start`` counts the ids of all documents before.  The window sees one row per file.
    """
    files = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, start in zip(frame["file"], frame["start"]):
                store, path = _store(folder)
                with store.open_input_file(f"{path}/{name}") as file:
                    reader = FrameReader(file)
                    starts = start + np.cumsum(reader.entries["size"], dtype=np.int64) // 4 - reader.entries["size"] // 4
                    for at in range(0, len(reader.ids), 1000):
                        ids = reader.ids[at:at + 1000]
                        yield pd.DataFrame({"doc_id": ids, "start": starts[at:at + len(ids)],
                                            "ids": [reader.tokens(i) for i in range(at, at + len(ids))]})

    found = files.repartition(shuffle_partitions(spark)).mapInPandas(read, "doc_id bigint, start bigint, ids binary")
    return found.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def stored_token_ids(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files and list what they hold: ``doc_id, start, n_tokens, ids_crc32``."""
    path = scratch_path(spark, "token-ids")
    write_token_files(read_table(spark, folder, "documents"), path,
                      tokenizer_file or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
