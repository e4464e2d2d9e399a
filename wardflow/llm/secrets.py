"""Find credentials in texts with column expressions alone.

Three patterns catch assigned secrets, access keys and long hex strings. Keys
without a tell-tale name are found by their randomness: along each long run of
key characters slides a window whose Shannon entropy is kept up to date from
the counts of its characters, and a run whose highest window exceeds the
threshold of its character class is a finding, unless an allow-list pattern
explains it. What the three patterns found is cut out of a run first, and each
part that is left is judged on its own. Texts without a match cost one search
for each pattern.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from wardflow.llm.text import own_columns, text_of, with_row

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
KEY_RUN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "entropy"]

WINDOW = 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Bits per character above which a window of a class looks random.
HEX_CLASS, HEX_BITS, ANY_BITS = r"^[0-9A-Fa-f]+$", 2.9, 3.7
#: Holds where capitals stand as in words: one that follows a small letter begins
#: a word, and no four words in a row have two letters.
WORD_CASE = r"(?!.*[a-z][A-Z](?![a-z]))(?!.*([A-Z][a-z]){4}(?![a-z]))"
#: Runs that look random but are not secret: words or digits alone, words and
#: numbers joined by signs, UUIDs, alphabets, and keys of documentation.
ALLOWED = (rf"^{WORD_CASE}[A-Za-z+/_=-]+$", r"^[0-9+/_=-]+$",
           # No repeated group here: on long runs it would use up the stack.
           rf"^{WORD_CASE}(?!.*(?:[A-Za-z][0-9]|[0-9][A-Za-z]))[A-Za-z0-9](?:[A-Za-z0-9+/_=-]*[A-Za-z0-9])?$",
           r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"(?i)abcdefghij|0123456789|example")

SPANS = "array<struct<start:int,kind:int,end:int,hit:string,value:string>>"


def _matches(text: Column, pattern: str, kind: int, group: int = 0) -> Column:
    """Spans of all matches: the texts between them and their own give the positions."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"), values.alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["hit"].alias("hit"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).cast(SPANS).alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found")), add, lambda s: s["found"])
    return F.when(text.rlike(pattern), F.filter(found, lambda s: s["hit"].isNotNull())).otherwise(F.array().cast(SPANS))


def peak_entropy(run: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits, of ``window`` characters of ``run`` in a row."""
    codes = F.transform(F.filter(F.split(run, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c))
    weights = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])  # n log n at place n

    def weigh(n: Column) -> Column:
        return F.get(weights, n)

    def move(s: Column, new: Column) -> Column:
        old = F.when(s["at"] >= window, F.get(s["codes"], s["at"] - window)).otherwise(0)
        new_n, old_n = F.get(s["counts"], new), F.get(s["counts"], old)
        total = s["total"] + F.when(new == old, 0.0).otherwise(
            weigh(new_n + 1) - weigh(new_n) + F.when(old > 0, weigh(old_n - 1) - weigh(old_n)).otherwise(0.0))
        counts = F.transform(s["counts"], lambda n, i: n + (i == new).cast("int") - ((i == old) & (old > 0)).cast("int"))
        bits = F.lit(math.log2(window)) - total / window
        peak = F.when(s["at"] >= window - 1, F.greatest(s["peak"], bits)).otherwise(s["peak"])
        return F.struct((s["at"] + 1).alias("at"), s["codes"].alias("codes"), counts.alias("counts"), total.alias("total"), peak.alias("peak"))

    start = F.struct(F.lit(0).alias("at"), codes.alias("codes"), F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"),
                     F.lit(0.0).alias("total"), F.lit(0.0).alias("peak"))
    return F.aggregate(codes, start, move, lambda s: s["peak"])


def _rest(run: Column, spans: Column) -> Column:
    """What ``spans``, ordered by start, leave of a run: its parts of WINDOW and more characters."""
    end = F.struct(run["end"].alias("start"), run["kind"].alias("kind"), run["end"].alias("end"), run["hit"].alias("hit"), run["value"].alias("value"))
    cuts = F.concat(F.filter(spans, lambda s: (s["start"] < run["end"]) & (run["start"] < s["end"])), F.array(end)).cast(SPANS)

    def cut(state: Column, span: Column) -> Column:
        part = F.substr(run["hit"], state["at"] - run["start"] + 1, span["start"] - state["at"])
        part = F.struct(state["at"].alias("start"), run["kind"].alias("kind"), span["start"].alias("end"), part.alias("hit"), part.alias("value"))
        found = F.when(span["start"] - state["at"] >= WINDOW, F.concat(state["found"], F.array(part)).cast(SPANS)).otherwise(state["found"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), found.alias("found"))

    return F.aggregate(cuts, F.struct(run["start"].alias("at"), F.array().cast(SPANS).alias("found")), cut, lambda s: s["found"])


def find_secrets(documents: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``documents`` with ``_base`` and ``_spans``: findings ordered by start, then kind.

    ``_base`` holds those of the three patterns, ``_spans`` also the random
    runs, or parts of runs, that lie outside them. A null text has none.
    """
    text = F.col("_text")
    rows = documents.withColumn("_text", text_of())
    assigned = F.filter(_matches(text, ASSIGNED, 0, group=2), lambda s: F.length(s["value"]) >= 6)
    access = F.filter(_matches(text, ACCESS_KEY, 1), lambda s: F.length(s["hit"]) >= 20)
    rows = rows.withColumn("_base", F.sort_array(F.concat(assigned, access, _matches(text, HEX, 2))))

    def is_random(s: Column) -> Column:
        known = F.lit(False)
        for pattern in allowed:
            known = known | s["hit"].rlike(pattern)
        limit = F.when(s["hit"].rlike(HEX_CLASS), HEX_BITS).otherwise(ANY_BITS)
        return F.when(known, False).otherwise(peak_entropy(s["hit"]) >= limit)

    parts = F.flatten(F.transform(_matches(text, KEY_RUN, 3), lambda run: _rest(run, F.col("_base"))))
    runs = F.filter(parts, is_random)
    return rows.withColumn("_spans", F.sort_array(F.concat("_base", runs))).drop("_text")


def _written(spans: str) -> Column:
    """kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def report_secrets(documents: DataFrame) -> DataFrame:
    """Number of findings by pattern and all spans for each row of ``documents`` (doc_id, text).

    Positions are code points, the end is exclusive. A null text has no
    findings; repeated rows are reported each; other columns are ignored.
    """
    found = find_secrets(documents.select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("_base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(_written("_base"), 256).alias("base_sha256"), _written("_spans").alias("spans"))


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every finding replaced by ``mask`` in the text; null texts stay null, all other columns stay."""
    text = F.col("text")

    def hide(s: Column, span: Column) -> Column:
        gap = F.substr(text, s["at"] + 1, span["start"] - s["at"])
        out = F.when(span["start"] >= s["at"], F.concat(s["out"], gap, F.lit(mask))).otherwise(s["out"])
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"), out.alias("out"))

    hidden = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), hide,
                         lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1)))
    masked = F.when(F.size("_spans") > 0, hidden).otherwise(text)
    return find_secrets(with_row(documents, "text")).select(*own_columns(documents.columns, masked))
