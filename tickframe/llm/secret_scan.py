"""Secrets in texts: three known forms, and strings that look drawn at random.

Known forms are assignments to names such as ``password``, access keys and long hexadecimal
strings.  For the rest, every longer run of letters, digits and ``+/_-`` is read in the
narrowest encoding that has all its characters, and tested as a random sequence of it:

* chi-squared: does every character of the encoding occur equally often?
* runs: does the text change between digits, small and large letters as often as chance would?
* serial correlation: does a character tell nothing about the next?

The three p-values are joined by Fisher's method.  A string that passes may still be an
ordinary name or number, most likely a short one.  So a second p-value says how likely
ordinary text of the same length would change between kinds of characters so often, and over
all strings of all texts only as many are reported as keep the share of false ones down
(Benjamini and Hochberg).
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.session import freeze
from tickframe.sources.tables import read_table

_VALUE = r"[A-Za-z0-9+/_.=-]"
#: Patterns of the known forms, in the order in which spans with one start are listed.
KNOWN = {
    "assign": rf"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({_VALUE}+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
RANDOM = "random"
LEAST_VALUE, LEAST_RANDOM = 6, 16
#: Encodings, narrowest first.  Strings of digits alone are numbers, not secrets.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}
_RUN = "[0-9]+|[a-z]+|[A-Z]+|[^0-9a-zA-Z]+"
_STEPS = 10  # steps of the evidence scale per unit
_MOST_EVIDENCE = 100


def _spans(pattern: str, kind: str) -> Column:
    """``start, kind, end, found`` of all matches in ``_text``, in characters.

    What a split leaves between the matches has the lengths that place them.
    """
    found = F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))
    gaps = F.split("_text", pattern, -1)
    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("m")))
    none = F.array().cast("array<struct<start:int,kind:string,end:int,found:string>>")

    def place(state: Column, pair: Column) -> Column:
        start = state["end"] + pair["gap"]
        end = start + F.length(pair["m"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["m"].alias("found"))
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("end"), none.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, place, lambda state: state["spans"])).otherwise(none)


def _log_p(z: Column) -> Column:
    """Logarithm of the chance that a normal value is as far from 0 as ``z`` (within 0.4 at 5)."""
    return -0.717 * F.abs(z) - 0.416 * z * z


def _by_encoding(value) -> Column:
    """``value(alphabet)`` of the string's own encoding, worked out once for each."""
    out = F.lit(None).cast("double")
    for name, alphabet in reversed(ENCODINGS.items()):
        out = F.when(F.col("encoding") == name, F.lit(float(value(alphabet)))).otherwise(out)
    return out


def _kinds(alphabet: str) -> list[float]:
    """Shares of digits, small and large letters and marks."""
    tests = (str.isdigit, str.islower, str.isupper, lambda c: not c.isalnum())
    return [sum(map(test, alphabet)) / len(alphabet) for test in tests]


def randomness(strings: DataFrame, ordinary_changes: float = 0.1) -> DataFrame:
    """Add ``encoding, p_random, evidence`` to rows with ASCII strings ``found``.

    ``p_random`` is the joint p-value of the three tests.  ``evidence`` is minus the logarithm
    of the chance that text which changes between kinds of characters at a rate of
    ``ordinary_changes`` does so as often (Chernoff's bound).  All are null for strings in no
    encoding and for numbers.
    """
    encoding = F.lit(None).cast("string")
    for name, alphabet in reversed(ENCODINGS.items()):
        encoding = F.when(F.translate("found", alphabet, "") == "", name).otherwise(encoding)
    n, k = F.length("found"), F.col("_k")
    rows = strings.withColumn("encoding", F.when(~F.col("found").rlike("^[0-9]*$"), encoding)).withColumns({
        "_n": n.cast("double"), "_k": _by_encoding(len),
        "_changes": (F.regexp_count("found", F.lit(_RUN)) - 1).cast("double"),
        "_rate": _by_encoding(lambda a: 1 - sum(s * s for s in _kinds(a))),
        "_twice": _by_encoding(lambda a: sum(s * (1 - s) ** 2 for s in _kinds(a))),
        "_letters": F.slice(F.split("found", ""), F.lit(1), n)})
    alphabet = F.element_at(F.create_map(*[F.lit(x) for pair in ENCODINGS.items() for x in pair]), F.col("encoding"))
    rows = rows.withColumn("_alphabet", alphabet).withColumns({
        "_squares": F.aggregate(F.array_distinct("_letters"), F.lit(0.0), lambda s, c: s + F.pow(n - F.length(F.replace("found", c, F.lit(""))), 2.0)),
        "_places": F.transform("_letters", lambda c: F.instr(F.col("_alphabet"), c) - 0.5 - k / 2)})
    n, rate = F.col("_n"), F.col("_rate")
    products = F.zip_with(F.slice("_places", F.lit(1), F.size("_places") - 1), F.slice("_places", F.lit(2), F.size("_places") - 1), lambda a, b: a * b)
    uniform = (k / n * F.col("_squares") - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))
    changes = (n - 1) * rate * (1 - rate) + 2 * (n - 2) * (F.col("_twice") - rate * rate)
    runs = (F.col("_changes") - (n - 1) * rate) / F.sqrt(changes)
    serial = F.aggregate(products, F.lit(0.0), lambda s, x: s + x) / (F.sqrt(n - 1) * (k * k - 1) / 12)
    half = -(_log_p(uniform) + _log_p(runs) + _log_p(serial))  # half of Fisher's sum, which has 6 degrees of freedom
    seen = F.col("_changes") / (n - 1)
    distance = seen * F.ln(seen / ordinary_changes) + F.when(seen < 1, (1 - seen) * F.ln((1 - seen) / (1 - ordinary_changes))).otherwise(0.0)
    evidence = F.when(seen > ordinary_changes, (n - 1) * distance).otherwise(F.when(F.col("encoding").isNotNull(), 0.0))
    return rows.withColumns({"p_random": F.exp(-half) * (1 + half + half * half / 2), "evidence": evidence}).select(
        *strings.columns, "encoding", "p_random", "evidence")


def least_evidence(strings: DataFrame, false_share: float) -> float:
    """The evidence from which on at most ``false_share`` of the strings are expected to be ordinary.

    Counts per step of the scale suffice, so the window sees a thousand rows at most.
    """
    step = F.floor(F.least(F.coalesce("evidence", F.lit(0.0)), F.lit(float(_MOST_EVIDENCE))) * _STEPS)
    counts = strings.groupBy(step.alias("step")).agg(F.count("*").alias("n"))
    counts = counts.withColumns({"above": F.sum("n").over(Window.orderBy(F.desc("step"))), "all": F.sum("n").over(Window.partitionBy())})
    fair = F.col("all") * F.exp(-F.col("step") / _STEPS) <= false_share * F.col("above")
    found = counts.filter(fair).agg(F.min("step")).first()[0]
    return math.inf if found is None else found / _STEPS


def find_secrets(docs: DataFrame, least_random: int = LEAST_RANDOM, least_p: float = 0.001, false_share: float = 0.01) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id, text``); null texts count as empty.

    ``spans`` is an array of ``start, kind, end`` in characters, the end exclusive, in order of
    the start and then of the kind.  Strings that overlap a known form are not listed again.
    Repeated rows and rows without an id keep spans of their own.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    value = rf"^{KNOWN['assign']}$"
    spans = {kind: _spans(pattern, kind) for kind, pattern in KNOWN.items()}
    spans["assign"] = F.filter(spans["assign"], lambda s: F.length(F.regexp_extract(s["found"], value, 2)) >= LEAST_VALUE)
    spans[RANDOM] = _spans(f"[A-Za-z0-9+/_-]{{{least_random},}}", RANDOM)
    scanned = texts.select("doc_id", *[column.alias(kind) for kind, column in spans.items()])
    known = F.concat(*[F.transform(kind, lambda s: s.dropFields("found")) for kind in KNOWN])
    scanned = scanned.select("doc_id", known.alias("known"), RANDOM).withColumn(RANDOM, F.filter(RANDOM, lambda s: ~F.exists(
        "known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))))
    # Stored without the texts; the row numbers must not change when they are read twice.
    scanned = freeze(scanned.withColumn("row", F.monotonically_increasing_id()))
    strings = freeze(randomness(scanned.select("row", F.inline(RANDOM))))
    passed = strings.filter((F.col("p_random") >= least_p) & (F.col("evidence") >= least_evidence(strings, false_share)))
    added = passed.groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("start", "kind", "end")).alias("added"))
    place = F.create_map(*[F.lit(x) for i, kind in enumerate([*KNOWN, RANDOM]) for x in (kind, i)])
    both = F.concat("known", F.coalesce("added", F.array().cast("array<struct<start:int,kind:string,end:int>>")))
    ordered = F.array_sort(F.transform(both, lambda s: F.struct(s["start"], F.element_at(place, s["kind"]), s.alias("span"))))
    return scanned.join(added, F.col("row") == F.col("_row"), "left").select(
        "doc_id", F.transform(ordered, lambda s: s["span"]).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the known forms in every document, a hash of their spans, and all spans as text."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != RANDOM)
    return found.select("doc_id", *map(number, KNOWN), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
