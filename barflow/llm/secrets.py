"""Secrets in texts: known shapes and high-entropy strings, with Spark SQL functions only."""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Credentials of known shape, as (kind, pattern, group that holds the secret, least length).
# The counted patterns match whole runs, so a run that is too short fails as a whole.
SHAPES = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
_RUN, _HEX, _LOWER, _UPPER = "[A-Za-z0-9+/_-]", "[0-9A-Fa-f]", "[a-z0-9]", "[A-Z0-9]"
_MIXED = "".join(f"(?={_RUN}*{c})" for c in ("[A-Z]", "[a-z]", "[0-9]"))


def _run(characters: str, *smaller: str, also: str = "") -> str:
    """Whole runs of 20 or more ``characters`` that need more than any of the ``smaller`` classes."""
    others = "".join(f"(?!{c}++(?!{_RUN}))" for c in smaller)
    return f"(?<!{_RUN}){others}{also}{characters}{{20,}}+(?!{_RUN})"


# Character classes of random strings: (kind, characters, pattern, least entropy in bits).
# A run belongs to the smallest class that holds it.  Of random strings of 20 characters,
# 99% reach the least entropy; for letters of one case with digits, those of base32 do.
# Without capitals, small letters and digits together, a long run is more often a path or
# a name in words, and has to reach more.
_DIGITS, _LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_BASE64 = _LETTERS.upper() + _LETTERS + _DIGITS + "+/-_"
CLASSES = [
    ("entropy_hex", _DIGITS + "abcdef", _run(_HEX), 2.9),
    ("entropy_lower", _LETTERS + _DIGITS, _run(_LOWER, _HEX), 3.34),
    ("entropy_upper", _LETTERS.upper() + _DIGITS, _run(_UPPER, _HEX), 3.34),
    ("entropy_base64", _BASE64, _run(_RUN, _HEX, _LOWER, _UPPER, also=_MIXED), 3.64),
    ("entropy_base64", _BASE64, _run(_RUN, _HEX, _LOWER, _UPPER, also=f"(?!{_MIXED})"), 3.9),
]
# Strings that look random but are no secrets: alphabets and digits in order, and paths.
ALLOWED = [r"(?i)abcdefghij", r"0123456789", r"^[a-z/_-]+$", r"^[A-Z/_-]+$"]


def _matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` with their first character's position, counted in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The text between two matches gives the distance from one to the next.
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    lengths = F.transform(F.arrays_zip(between.alias("before"), found.alias("value")), lambda pair: F.struct(
        F.length(pair["before"]).alias("before"), F.length(pair["value"]).alias("own")))

    def step(done: Column, length: Column) -> Column:
        at = done["at"] + length["before"]
        return F.struct((at + length["own"]).alias("at"), F.concat(done["all"], F.lit(","), at.cast("string")).alias("all"))

    # The positions are listed in a string, as adding to an array copies it at great cost.
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("all"))
    starts = F.slice(F.split(F.aggregate(lengths, start, step, lambda done: done["all"]), ","), F.lit(2), F.size(found))
    placed = F.transform(F.arrays_zip(found.alias("value"), starts.alias("start")), lambda m: F.struct(
        m["value"].alias("value"), m["start"].cast("int").alias("start")))
    # Most texts hold no match, and then nothing else is looked for.
    return F.when(F.size(found) == 0, F.array().cast("array<struct<value:string,start:int>>")).otherwise(placed)


def window_entropy(value: Column, characters: str, width: int) -> Column:
    """Largest Shannon entropy, in bits per character, of any ``width`` consecutive characters.

    One pass keeps the count of every character in the window.  As the window moves,
    one count rises and one falls, and the sum of count x log2(count) changes by
    those two terms alone.  ``width`` is at most 90.
    """
    def term(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    # The counts are one string with a character for each, as a string is far cheaper to change than an array.
    def count(counts: Column, place: Column) -> Column:
        return F.ascii(F.substr(counts, place, F.lit(1))) - zero

    def changed(counts: Column, place: Column, by: int) -> Column:
        return F.when(place > 0, F.overlay(counts, F.char(count(counts, place) + zero + by), place, 1)).otherwise(counts)

    def move(state: Column, step: Column) -> Column:
        """The character numbered ``into`` enters; ``out``, ``width`` places before it, leaves (0: none)."""
        into, out = step["into"], step["out"]
        n_into, n_out = count(state["counts"], into), count(state["counts"], out)
        same = into == out
        total = F.when(same, state["total"]).otherwise(
            state["total"] + F.when(into > 0, term(n_into + 1) - term(n_into)).otherwise(F.lit(0.0))
            + F.when(out > 0, term(n_out - 1) - term(n_out)).otherwise(F.lit(0.0)))
        counts = F.when(same, state["counts"]).otherwise(changed(changed(state["counts"], into, 1), out, -1))
        entropy = F.when(state["n"] >= width - 1, F.lit(log2(width)) - total / width).otherwise(F.lit(0.0))
        return F.struct((state["n"] + 1).alias("n"), counts.alias("counts"), total.alias("total"),
                        F.greatest(state["best"], entropy).alias("best"))

    zero = 33
    # Every character is looked up once, before the pass.
    into = F.transform(F.split(value, ""), lambda c: F.position(c, F.lit(characters)))
    out = F.slice(F.concat(F.array_repeat(F.lit(0), width), into), F.lit(1), F.length(value))
    start = F.struct(F.lit(0).alias("n"), F.lit(chr(zero) * len(characters)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0.0).alias("best"))
    return F.aggregate(F.arrays_zip(into.alias("into"), out.alias("out")), start, move, lambda state: state["best"])


def _spans(matches: Column, kind: str, rank: int) -> Column:
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
        (m["start"] + F.length(m["value"])).alias("end")))


def _with_secret(matches: Column, pattern: str, group: int, least: int) -> Column:
    """The matches whose ``group`` has at least ``least`` characters."""
    return F.filter(matches, lambda m: F.length(F.regexp_extract(m["value"], pattern, group)) >= least)


def _random_ones(matches: Column, characters: str, window: int, least: float) -> Column:
    """The matches with a window of at least ``least`` bits; case counts only if ``characters`` has capitals."""
    any_case = characters == characters.lower()
    return F.filter(matches, lambda m: window_entropy(
        F.lower(m["value"]) if any_case else m["value"], characters, window) >= least)


def _clear_of(known: Column, new: Column) -> Column:
    """The spans of ``new`` that overlap none of ``known``, found in one pass from each end."""
    def one_way(spans: Column, limit: int, blocked, moved) -> Column:
        """Keep known spans, and new ones that are not beyond the limit set by the known ones before them."""
        def step(state: Column, span: Column) -> Column:
            is_known = span["rank"] < len(SHAPES)
            return F.struct(F.when(is_known, moved(state["limit"], span)).otherwise(state["limit"]).alias("limit"),
                            F.concat(state["marks"], F.when(~is_known & blocked(state["limit"], span), "-,").otherwise("+,")).alias("marks"))

        start = F.struct(F.lit(limit).alias("limit"), F.lit("").alias("marks"))
        marks = F.split(F.aggregate(spans, start, step, lambda state: state["marks"]), ",")
        marked = F.arrays_zip(spans.alias("span"), F.slice(marks, F.lit(1), F.size(spans)).alias("mark"))
        return F.transform(F.filter(marked, lambda m: m["mark"] == "+"), lambda m: m["span"])

    clear = one_way(F.array_sort(F.concat(known, new)), 0, lambda end, span: span["start"] < end,
                    lambda end, span: F.greatest(end, span["end"]))
    clear = one_way(F.reverse(clear), 2**31 - 1, lambda start, span: span["end"] > start,
                    lambda start, span: F.least(start, span["start"]))
    return F.when((F.size(known) == 0) | (F.size(new) == 0), new).otherwise(
        F.filter(clear, lambda span: span["rank"] >= len(SHAPES)))


def find_secrets(docs: DataFrame, allowed: list[str] | None = None, window: int = 20) -> DataFrame:
    """Add ``secrets``: every suspected secret of a text as (``start``, ``rank``, ``kind``, ``end``).

    Positions count characters from 0, ``end`` is exclusive, and spans are sorted by
    start and then in the order of :data:`SHAPES` and :data:`CLASSES` (``rank``):

    * known shapes: assignments to names such as ``password``, access keys, long hex numbers
    * random strings of hex digits, letters of one case with digits, or base64 characters: those with ``window`` consecutive
      characters of high entropy, unless they match a pattern of ``allowed`` (default
      :data:`ALLOWED`) or overlap a span of known shape

    A null text has none.  An existing column named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = []
    for rank, (kind, pattern, group, least) in enumerate(SHAPES):
        found = _matches(text, pattern)
        if group:
            found = _with_secret(found, pattern, group, least)
        known.append(_spans(found, kind, rank))
    docs = docs.withColumn("secrets", F.concat(*known))
    suppressed = "|".join(f"(?:{p})" for p in (ALLOWED if allowed is None else allowed)) or r"(?!)"
    random = []
    for rank, (kind, characters, pattern, least) in enumerate(CLASSES, len(SHAPES)):
        found = F.filter(_matches(text, pattern), lambda m: ~m["value"].rlike(suppressed))
        random.append(_spans(_random_ones(found, characters, window, least), kind, rank))
    # A column of its own, so that the spans are found once however often they are looked at.
    docs = docs.withColumn("__random", F.concat(*random))
    return docs.withColumn("secrets", F.array_sort(F.concat("secrets", _clear_of(F.col("secrets"), F.col("__random"))))).drop("__random")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
