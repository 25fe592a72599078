"""SentencePiece encoding and decoding, word by word in numpy.

A text is cut into units: white space with the word it leads to, and what follows a word from
its first full stop or comma on.  No piece spans two units,
so each distinct unit is encoded once.  Units of equal length advance together through a
Viterbi table: for every end position, the hashes of all substrings ending there are looked
up among the sorted hashes of the pieces, and the best piece is kept as a backpointer.

For a unigram model the best piece has the highest total score.  For a merge (BPE) model
only a piece that its merges would really leave next to the one before may follow it; one
candidate per position passes, and the result is the model's own encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType

from tickframe.sources.tables import read_table

SPACE = "▁"
_LETTER = "[a-zA-ZÀ-ÿ]"
_UNIT = re.compile(f"{SPACE}*[^{SPACE}\\n\\t.,]*{_LETTER}(?=[.,])|{SPACE}*[^{SPACE}\\n\\t]+|{SPACE}+|[\\n\\t]")
_PIECES = (StructType().add("ids", ArrayType(IntegerType())).add("n_pieces", IntegerType())
           .add("restored", BooleanType()))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CACHED_UNITS, _MEMO_BITS = 300_000, 20
_WINDOW, _TABLE_CELLS = 128, 200_000


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes of equally long texts (one per row), modulo 2**64."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * _BASE + codes[:, i] + np.uint64(1)
    return out


def _codes(texts: list[str]) -> np.ndarray:
    """Code points of equally long texts, one row each."""
    joined = "".join(texts).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, np.uint32).astype(np.uint64).reshape(len(texts), -1)


class PieceModel:
    """A SentencePiece model as sorted arrays.  ``data`` is the content of a ``.model`` file."""

    def __init__(self, data: bytes, unigram: bool = False):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=data)
        library, size = self.library, self.library.vocab_size()
        self.unigram = unigram
        self.bytes = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        plain = [i for i in range(size)
                 if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.texts = {library.id_to_piece(i): i for i in plain}
        if any(re.search(f"[^{SPACE}]{SPACE}|.[\\n\\t]|[\\n\\t].|{_LETTER}[.,]", t, re.S) for t in self.texts):
            raise ValueError("this model has pieces that span words")
        self.scores = np.array([library.get_score(i) for i in range(size)] + [min(map(library.get_score, plain)) - 10])
        self.unknown = size
        self.longest = max(map(len, self.texts))
        self.powers = np.array([pow(int(_BASE), n, 1 << 64) for n in range(self.longest + 1)], np.uint64)
        by_length: dict[int, list[str]] = {}
        for text in self.texts:
            by_length.setdefault(len(text), []).append(text)
        hashes = np.concatenate([_prefix_hashes(_codes(t))[:, -1] for t in by_length.values()])
        ids = np.array([self.texts[t] for texts in by_length.values() for t in texts])
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], ids[order]
        self.likely = np.zeros(1 << _MEMO_BITS, bool)  # spares most searches for what is no piece
        self.likely[self.keys >> np.uint64(64 - _MEMO_BITS)] = True
        if not unigram:
            self._learn_merges()
        self.units: dict[str, bytes] = {}

    def _learn_merges(self) -> None:
        """How merges build each piece, and which two pieces merge into which.

        The better its score, the earlier a merge happens, so scores give merges their time.
        """
        size = self.unknown + 1
        self.time = np.full(size, -1.0)
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        joins = {}
        for text, i in self.texts.items():
            parts = list(text)
            while len(parts) > 1:
                found = [(-self.scores[self.texts[a + b]], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.texts]
                if not found:
                    break
                at = min(found)[1]
                if len(parts) == 2 and parts[0] in self.texts and parts[1] in self.texts:
                    self.left[i], self.right[i] = self.texts[parts[0]], self.texts[parts[1]]
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            if len(text) > 1:
                self.time[i] = -self.scores[i]
            for cut in range(1, len(text)):
                a, b = self.texts.get(text[:cut]), self.texts.get(text[cut:])
                if a is not None and b is not None:
                    joins[a * size + b] = i
        self.join_keys = np.array(sorted(joins), np.int64)
        self.join_ids = np.array([joins[k] for k in self.join_keys.tolist()], np.int64)
        self.asked, self.answers = np.full(1 << _MEMO_BITS, -1), np.zeros(1 << _MEMO_BITS, bool)
        self.built = (self.time < 0) | (self.left >= 0)

    def _may_follow(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging would leave these two pieces side by side; recent answers are kept."""
        key = before * (self.unknown + 1) + piece
        slot = (key.astype(np.uint64) * _BASE >> np.uint64(64 - _MEMO_BITS)).astype(np.int64)
        new = np.flatnonzero(self.asked[slot] != key)
        if len(new):
            once, at = np.unique(key[new], return_index=True)
            at = new[at]
            fine = self._stay_apart(before[at], piece[at])
            answers = self.answers[slot]
            answers[new] = fine[np.searchsorted(once, key[new])]
            self.asked[slot[at]], self.answers[slot[at]] = once, fine
            return answers
        return self.answers[slot]

    def _stay_apart(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging would leave these two pieces side by side.

        Walk back through the merges that built both, latest first.  If the two parts that
        then touch could merge with each other before the merge just undone, they would have.
        """
        before, piece = before.copy(), piece.copy()
        fine = np.ones(len(before), bool)
        limit, ties = np.full(len(before), np.inf), np.zeros(len(before), bool)
        open_ = np.arange(len(before))
        while len(open_):
            a, b = before[open_], piece[open_]
            key = a * (self.unknown + 1) + b
            at = np.minimum(np.searchsorted(self.join_keys, key), len(self.join_keys) - 1)
            when = np.where(self.join_keys[at] == key, self.time[self.join_ids[at]], np.inf)
            wrong = (when < limit[open_]) | (ties[open_] & (when == limit[open_]) & np.isfinite(when))
            fine[open_[wrong]] = False
            last_left = self.time[a] > self.time[b]
            latest = np.maximum(self.time[a], self.time[b])
            # Of equal merges the leftmost comes first: one undone on the right loses a tie.
            limit[open_], ties[open_] = latest, ~last_left
            before[open_] = np.where(last_left, self.right[a], a)
            piece[open_] = np.where(last_left, b, self.left[b])
            open_ = open_[~wrong & (latest >= 0)]
        return fine

    def _tables(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For units of one length and every end position: best score, its last piece and where that starts."""
        codes = _codes(units)
        count, length = codes.shape
        hashes = _prefix_hashes(codes)
        best = np.full((count, length + 1), -np.inf)
        best[:, 0] = 0
        piece, start = np.zeros((count, length + 1), np.int64), np.zeros((count, length + 1), np.int64)
        for end in range(1, length + 1):
            begins = np.arange(max(0, end - self.longest), end)
            wanted = hashes[:, end, None] - hashes[:, begins] * self.powers[end - begins]
            ids = np.full(wanted.shape, self.unknown)
            maybe = np.nonzero(self.likely[wanted >> np.uint64(64 - _MEMO_BITS)])
            at = np.minimum(np.searchsorted(self.keys, wanted[maybe]), len(self.keys) - 1)
            ids[maybe] = np.where(self.keys[at] == wanted[maybe], self.ids[at], self.unknown)
            found = ids != self.unknown
            found[:, -1] = True  # a lone character always stands, at worst as unknown
            if self.unigram:
                totals = np.where(found, best[:, begins] + self.scores[ids], -np.inf)
            else:
                found &= self.built[ids]
                row, column = np.nonzero(found & (begins > 0))
                found[row, column] = self._may_follow(piece[row, begins[column]], ids[row, column])
                totals = np.where(found, (end - begins).astype(float), -np.inf)
            chosen = totals.argmax(1)
            rows = np.arange(count)
            best[:, end], piece[:, end], start[:, end] = totals[rows, chosen], ids[rows, chosen], begins[chosen]
        return best, piece, start

    def _read_back(self, unit: str, pieces: list[int], starts: list[int]) -> bytes:
        """The ids of the best way to the end of ``unit``, as 32-bit numbers in bytes."""
        ids, end = [], len(unit)
        while end:
            i, begin = pieces[end], starts[end]
            if i == self.unknown:
                ids += self.bytes[list(unit[begin:end].encode("utf-8", "replace"))][::-1].tolist()
            else:
                ids.append(i)
            end = begin
        return np.array(ids[::-1], np.int32).tobytes()

    def _encode_equal(self, units: list[str]) -> list[bytes]:
        """Encode units of one length together."""
        _, piece, start = self._tables(units)
        return [self._read_back(*found) for found in zip(units, piece.tolist(), start.tolist())]

    def _encode_long(self, units: list[str]) -> dict[str, bytes]:
        """Encode long units, such as text without spaces, by windows that advance together.

        A position's entry depends on as many positions before it as the longest piece has
        characters.  So where two overlapping windows agree for that long, the later one is right
        from there on.  A unit whose windows never agree is encoded in one go.
        """
        width = _WINDOW + 8 * self.longest
        places: dict[int, list[tuple[str, int]]] = {}
        for unit in units:
            for at in range(0, len(unit), _WINDOW):
                places.setdefault(min(width, len(unit) - at), []).append((unit, at))
        tables = {}
        for size, windows in places.items():
            for first in range(0, len(windows), _TABLE_CELLS // size + 1):
                part = windows[first:first + _TABLE_CELLS // size + 1]
                tables.update(zip(part, zip(*self._tables([unit[at:at + size] for unit, at in part]))))
        return {unit: self._join_windows(unit, tables) or self._encode_equal([unit])[0] for unit in units}

    def _join_windows(self, unit: str, tables: dict) -> bytes | None:
        piece, start = np.zeros(len(unit) + 1, np.int64), np.zeros(len(unit) + 1, np.int64)
        score = np.zeros(len(unit) + 1)
        for at in range(0, len(unit), _WINDOW):
            best, pieces, starts = tables[unit, at]
            end, fresh = at + len(pieces), 0
            if at:
                both = min(8 * self.longest + 1, len(pieces))
                same = (piece[at:at + both] == pieces[:both]) & (start[at:at + both] == starts[:both] + at)
                if self.unigram:  # scores count from different starts
                    apart = score[at:at + both] - best[:both]
                    same[1:] &= np.abs(np.diff(apart)) < 1e-6
                runs = np.convolve(same[1:], np.ones(self.longest, int), "valid") == self.longest
                if both == len(pieces) and end == len(unit) + 1 and not runs.any():
                    break  # the window before reaches the end as well
                if not runs.any():
                    return None
                fresh = int(runs.argmax()) + self.longest
            piece[at + fresh:end], start[at + fresh:end], score[at + fresh:end] = pieces[fresh:], starts[fresh:] + at, best[fresh:]
        return self._read_back(unit, piece.tolist(), start.tolist())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; a null text has none.  Units seen before come from a bounded store."""
        cut = [_UNIT.findall(self.library.normalize(t) if t else "") for t in texts]
        if len(self.units) > _CACHED_UNITS:
            self.units.clear()
        new: dict[int, list[str]] = {}
        unseen = set().union(*cut) - self.units.keys()
        long = [unit for unit in unseen if len(unit) > 4 * _WINDOW]
        self.units.update(self._encode_long(long))
        for unit in unseen.difference(long):
            new.setdefault(len(unit), []).append(unit)
        for units in new.values():
            step = max(1, 200_000 // (len(units[0]) + 16))
            for at in range(0, len(units), step):
                part = units[at:at + step]
                self.units.update(zip(part, self._encode_equal(part)))
        return [np.frombuffer(b"".join(map(self.units.__getitem__, units)), np.int32) for units in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The normalised text that the ids stand for, without the space put before it."""
        if not hasattr(self, "_spelled"):
            spelled = {i: t.replace(SPACE, " ").encode("utf-8") for t, i in self.texts.items()}
            self._spelled = spelled | {int(i): bytes([b]) for b, i in enumerate(self.bytes)}
        text = b"".join(map(self._spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def _loaded(data: bytes) -> PieceModel:
    return PieceModel(data)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``ids``, ``n_pieces`` and ``restored`` (decoding gives the text back).

    Null texts have null ids, empty texts none.  ``model_file`` is read where the job starts
    and sent along, so executors need no access to it.  Columns of these names are replaced.
    """
    with open(model_file, "rb") as file:
        data = docs.sparkSession.sparkContext.broadcast(file.read())

    kept = docs.drop("ids", "n_pieces", "restored")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _loaded(data.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column("text").to_pylist()
                ids = model.encode(texts)
                missing = np.array([t is None for t in texts])
                ends = np.cumsum([0, *map(len, ids)])
                found = [
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32(), mask=np.append(missing, False)), np.concatenate(ids)),
                    pa.array(np.diff(ends), pa.int32(), mask=missing),
                    pa.array([t is None or model.decode(i) == t for i, t in zip(ids, texts)], mask=missing),
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, *found], [*part.schema.names, "ids", "n_pieces", "restored"])

    schema = StructType([*kept.schema.fields, *_PIECES.fields])
    return kept.mapInArrow(pieces, schema)


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document as piece ids: ``doc_id, ids, n_pieces, restored``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_documents(docs, model_file or default_model()).drop("text")


def default_model() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
