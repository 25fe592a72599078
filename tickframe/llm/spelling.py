"""Spelling variants: words one letter apart, grouped under the form that is far more frequent.

Words are arranged in a trie by how many letters of the first group they have, then of the
second, and so on.  One inserted, deleted or replaced letter makes one count too large, one
too small, or both, so a search goes down with a surplus and a deficit of one to spend.
What it meets in a leaf is checked letter by letter.

The top of the trie is cut into subtrees of bounded size, one per task.  A word is filed in
its own subtree and visits the others that it can reach.  Of two words one visits, the other
is visited, and both learn of it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import freeze

#: Runs of these are words; only A to Z are lower-cased.
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A letter's group is its code point modulo this.  The common letters then spread well.
GROUPS = 12
SUBTREE_WORDS = 20_000
_LEAF_WORDS, _MOST_CUTS, _CELLS = 48, 10_000, 4_000_000


def count_words(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word, n`` of all words of ``text`` with enough letters that occur often enough."""
    run = F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0)))
    return (docs.select(run.alias("run")).groupBy(F.translate("run", UPPER, LOWER).alias("word"))
            .agg(F.count("*").alias("n")).filter(F.col("n") >= least_count))


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each group a word has, 255 at the most, one row per word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(owner * GROUPS + codes % GROUPS, minlength=len(words) * GROUPS)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, GROUPS)


def _spent(gap: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The budgets spent after a difference in counts, and who has not overspent."""
    surplus, deficit = surplus + np.maximum(gap, 0), deficit + np.maximum(-gap, 0)
    return surplus, deficit, np.flatnonzero((surplus <= 1) & (deficit <= 1))


def _reached(counts: np.ndarray, cuts: dict[bytes, int]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Subtrees that words can reach: its path, the words' numbers, and whether it is their own."""
    none = np.zeros(len(counts), np.int16)
    open_nodes = [(b"", np.arange(len(counts)), none, none)]
    while open_nodes:
        path, asks, surplus, deficit = open_nodes.pop()
        if path not in cuts or len(path) == GROUPS:
            yield path, asks, (surplus == 0) & (deficit == 0)
            continue
        mine = counts[asks, len(path)].astype(np.int16)
        for value in range(max(0, mine.min() - 1), min(255, mine.max() + 1) + 1):
            more, less, on = _spent(mine - value, surplus, deficit)
            if len(on):
                open_nodes.append((path + bytes([value]), asks[on], more[on], less[on]))


def _deal(words: list[str], cuts: dict[bytes, int]) -> pd.DataFrame:
    """``at, node, own``: the subtrees of each word, its own and those later in order that it visits."""
    found = []
    for path, asks, own in _reached(letter_counts(words), cuts):
        shares = cuts.get(path, 1) if len(path) == GROUPS else 1  # too many words with equal counts
        mine = np.array([zlib.crc32(words[i].encode("utf-8", "surrogatepass")) % shares for i in asks]) if shares > 1 else np.zeros(len(asks), int)
        for share in range(shares):
            found.append(pd.DataFrame({"at": asks, "node": path + share.to_bytes(4, "big"), "own": own & (mine == share)}))
    dealt = pd.concat(found, ignore_index=True)
    nodes = sorted(dealt["node"].unique(), key=lambda node: (len(node), node))
    place = dealt["node"].map({node: i for i, node in enumerate(nodes)}).to_numpy()
    home = np.zeros(len(words), int)
    home[dealt["at"][dealt["own"]]] = place[dealt["own"]]
    return dealt[place >= home[dealt["at"]]]


def _fitting(counts: np.ndarray, filed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of two words whose counts differ by one surplus and one deficit at the most.

    The first ``filed`` words form the trie, and all words search it.  Two filed words come once.
    """
    order = np.lexsort(counts[:filed].T[::-1])
    trie = counts[:filed][order].astype(np.int16)
    none = np.zeros(len(counts), np.int16)
    stack = [(0, filed, 0, np.arange(len(counts)), none, none)]
    while stack:
        low, high, level, asks, surplus, deficit = stack.pop()
        if high - low <= _LEAF_WORDS or level == GROUPS:
            step = max(1, _CELLS // ((high - low) * GROUPS))
            for at in range(0, len(asks), step):
                some = slice(at, at + step)
                gap = counts[asks[some], None, level:] - trie[low:high, level:]
                fits = ((surplus[some, None] + np.maximum(gap, 0).sum(2) <= 1)
                        & (deficit[some, None] + np.maximum(-gap, 0).sum(2) <= 1))
                i, j = np.nonzero(fits)
                i, j = asks[some][i], order[low + j]
                yield i[i > j], j[i > j]
            continue
        column = trie[low:high, level]
        ends = np.flatnonzero(np.diff(column, append=-1)) + 1
        for start, end in zip([0, *ends[:-1]], ends):
            more, less, on = _spent(counts[asks, level] - column[start], surplus, deficit)
            if len(on):
                stack.append((low + start, low + end, level + 1, asks[on], more[on], less[on]))


def word_ends(words: list[str]) -> np.ndarray:
    """Two numbers per word for its first and its last three letters, 0 if it has less than six."""
    ends = np.array([w[:3] + w[-3:] if len(w) >= 6 else "\0" * 6 for w in words], "U6").view("<u4").reshape(-1, 2, 3).astype(np.int64)
    return (ends[:, :, 0] << 42) + (ends[:, :, 1] << 21) + ends[:, :, 2]


def one_apart(words: list[str], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs of different words, given by number, are one inserted, deleted or replaced letter apart."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
    sizes = np.array([len(w) for w in words])
    starts = np.cumsum(sizes) - sizes
    near = np.zeros(len(left), bool)
    shorter = np.minimum(sizes[left], sizes[right])
    close = np.abs(sizes[left] - sizes[right]) <= 1
    for size in np.unique(shorter[close]):
        pairs = np.flatnonzero(close & (shorter == size))
        step, letters = max(1, _CELLS // max(1, size)), np.arange(size)
        for at in range(0, len(pairs), step):
            some = pairs[at:at + step]
            a, b = left[some], right[some]
            front = codes[starts[a, None] + letters] != codes[starts[b, None] + letters]
            back = codes[(starts + sizes)[a, None] - 1 - letters] != codes[(starts + sizes)[b, None] - 1 - letters]
            same = sum(np.where(x.any(1), x.argmax(1), size) for x in (front, back))
            near[some] = same >= np.maximum(sizes[a], sizes[b]) - 1
    return near


def _search(node: pd.DataFrame) -> pd.DataFrame:
    """What the words of one subtree learn of each other and of the visitors."""
    node = node.sort_values("own", ascending=False, kind="stable", ignore_index=True)
    words, n, filed = node["word"].tolist(), node["n"].to_numpy(), int(node["own"].sum())
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    ranked = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
    rank = np.empty(len(words), np.int64)
    rank[ranked] = np.arange(len(words))
    ends = word_ends(words)
    held, size = [], 0

    def learn() -> None:
        i, j = (np.concatenate(side) for side in zip(*held))
        fits = one_apart(words, i, j)
        for a, b in ((i[fits], j[fits]), (j[fits], i[fits])):
            np.add.at(near, a, 1)
            np.minimum.at(best, a, rank[b])

    for i, j in _fitting(letter_counts(words).astype(np.int16), filed) if filed else ():
        # One letter cannot change both ends of a word with six letters or more.
        alike = np.flatnonzero((ends[i, 0] == ends[j, 0]) | (ends[i, 1] == ends[j, 1]) | (ends[i, 0] == 0) | (ends[j, 0] == 0))
        held.append((i[alike], j[alike]))
        size += len(alike)
        if size > _CELLS // 4:
            learn()
            held, size = [], 0
    if held:
        learn()
    told = node["own"] | (near > 0)
    found = [ranked[r] if r < len(words) else None for r in best[told]]
    return pd.DataFrame({"word": node["word"][told], "n": node["n"][told], "n_near": near[told],
                         "form_n": [0 if i is None else n[i] for i in found],
                         "form": np.array([None if i is None else words[i] for i in found], object)})


def _cuts(words: DataFrame, most: int) -> dict[bytes, int]:
    """Paths in the trie that more than ``most`` words share, with the number of shares they make.

    ``most`` grows with very large vocabularies, so there are at most ``_MOST_CUTS`` on a level.
    """
    most = max(most, words.count() // _MOST_CUTS)
    cuts: dict[bytes, int] = {}
    for level in range(GROUPS + 1):
        large = (words.groupBy(F.substring("path", 1, level).alias("path")).count().filter(F.col("count") > most)).collect()
        cuts |= {bytes(r["path"]): -(-r["count"] // most) for r in large}
        if not large:
            break
    return cuts


def near_words(words: DataFrame, subtree: int = SUBTREE_WORDS) -> DataFrame:
    """``word, n, n_near, form_n, form`` for every row of ``word, n``: how many others are one
    letter apart, and the most frequent of them (equal ones: the first in code-point order)."""
    @F.pandas_udf("binary")
    def path(word: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for row in letter_counts(word.tolist())])

    words = freeze(words.select("word", "n", path("word").alias("path")))
    cuts = words.sparkSession.sparkContext.broadcast(_cuts(words, subtree))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                dealt = _deal(frame["word"].tolist(), cuts.value)
                yield frame.iloc[dealt["at"]].assign(node=dealt["node"].to_numpy(), own=dealt["own"].to_numpy())

    met = (words.select("word", "n").mapInPandas(deal, "word string, n bigint, node binary, own boolean")
           .groupBy("node").applyInPandas(_search, "word string, n bigint, n_near bigint, form_n bigint, form string"))
    first = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("n"), "form")))
    return met.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), first.alias("first")).select(
        "word", "n", "n_near", (-F.col("first.n")).alias("form_n"), "first.form")


def spelling_variants(words: DataFrame, ratio: int = 10, subtree: int = SUBTREE_WORDS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``word, n`` (distinct words, no nulls).

    ``form`` is the most frequent word one letter apart, if it is at least ``ratio`` times as
    frequent; else it is null.  ``root`` is where the forms of forms end, the word itself at least.
    """
    near = near_words(words, subtree)
    known = F.col("form_n") >= ratio * F.col("n")
    found = freeze(near.withColumns({"form": F.when(known, F.col("form")), "form_n": F.when(known, F.col("form_n"))}))
    # Every turn doubles the steps that a link spans; n grows by `ratio` a step, so there are few.
    links = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("_via"), F.col("root").alias("_root"))
        longer = freeze(links.join(further, F.col("root") == F.col("_via"), "left"))
        links = longer.select("word", F.coalesce("_root", "root").alias("root"))
        if longer.filter("_root is not null").isEmpty():
            break
    return found.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
