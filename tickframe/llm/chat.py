"""Chat formatting with any template, and the part of the output that counts for the loss.

The template is a black box: a function from turns to one string.  It is given the first
turn, the first two, and so on; what each step adds is the turn's span.  If a longer prefix
changes what stood before, the template rewrites history and its spans mean nothing, which
is reported.  The text inside a span is found by rendering the turn with two other texts:
what stays the same before and after is the template's.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

START, END = "<|im_start|>", "<|im_end|>"
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.S)


def escape(text: str) -> str:
    """Break up ``<|``, which every control string starts with, so that it can be undone."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between its marks, role on the first line."""
    return "".join(f"{START}{escape(_one_line(role))}\n{escape(text)}{END}\n" for role, text in turns)


def _one_line(role: str) -> str:
    return role.replace("%", "%25").replace("\n", "%0A")


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` was given."""
    return [(unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text))
            for role, text in _TURN.findall(formatted)]


def _shared(a: str, b: str) -> int:
    """Length of the common start, found by halving: whole slices compare faster than characters."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def render(template: Template, turns: list[Turn], trained: str = "assistant") -> tuple[str, list[tuple[int, int]], bool]:
    """The formatted turns, the spans of the texts of ``trained`` turns, and if history was rewritten."""
    before, spans = "", []
    for n, (role, _) in enumerate(turns, 1):
        now = template(turns[:n])
        if not now.startswith(before):
            return template(turns), [], True
        if role == trained:
            one, other = (template([*turns[:n - 1], (role, probe)]) for probe in ("a", "b"))
            start, after = _shared(one, other), _shared(one[::-1], other[::-1])
            if one[:start] != now[:start] or one[len(one) - after:] != now[len(now) - after:]:
                return template(turns), [], True
            spans.append((start, len(now) - after))
        before = now
    return before, spans, False


def format_conversations(rows: DataFrame, template: Template = marked_turns, trained: str = "assistant") -> DataFrame:
    """One row per conversation of ``rows`` (``conv_id, turn, role, text``):
    ``conv_id, formatted, loss_spans`` (start and end in characters), ``rewritten``.

    Turns are in order of ``turn``, equal ones by role and text; repeated rows are turns of
    their own.  Null roles and texts count as empty.  A conversation becomes one string, so
    it has to fit in a task.
    """
    @F.pandas_udf("struct<formatted:string,loss_spans:array<struct<start:int,end:int>>,rewritten:boolean>")
    def formatted(turns: pd.Series) -> pd.DataFrame:
        found = [render(template, [(t["role"], t["text"]) for t in conversation], trained) for conversation in turns]
        return pd.DataFrame({"formatted": [f for f, _, _ in found],
                             "loss_spans": [[{"start": a, "end": b} for a, b in spans] for _, spans, _ in found],
                             "rewritten": [r for _, _, r in found]})

    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", formatted("turns").alias("f")).select("conv_id", "f.*")


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from conversations in the default format:
    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``."""
    @F.pandas_udf("struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string>")
    def digests(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for whole, marked in zip(text, spans):
            turns = read_turns(whole)
            loss = "".join(unescape(whole[s["start"]:s["end"]]) for s in marked)
            listed = "".join(f"{role}\n{said}\n" for role, said in turns)
            out.append((len(turns), hashlib.sha256(listed.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()))
        return pd.DataFrame(out, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    return formatted.select("conv_id", digests("formatted", "loss_spans").alias("d"),
                            F.length("formatted").cast("bigint").alias("formatted_chars")).select("conv_id", "d.*", "formatted_chars")
