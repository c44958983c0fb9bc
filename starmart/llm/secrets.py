"""Secrets in texts: known forms by pattern, unknown ones by the entropy of their characters.

Everything is a column expression. A candidate is an unbroken string of 16 characters or more that mixes
letters and digits, or letters of both cases. A window slides over it; the counts of the characters in the window change by one in and one
out at each step, and with them the window's Shannon entropy. Each character class has its own window
and threshold. Candidates on the allow-list, and those that overlap a known form, are not reported.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the part of a match whose length counts (0: all), its least length.
KNOWN_FORMS = [
    ("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: Letters with digits, perhaps with signs between, or letters of both cases alone.
CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?:(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}"
             r"|(?=[a-z]*[A-Z])(?=[A-Z]*[a-z])[A-Za-z]{16,}(?![A-Za-z0-9+/_=-]))")
#: Strings that look random but are no secrets: UUIDs, dates with times, placeholders, one character repeated.
ALLOWED = [r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", r"(?i)example|sample|dummy|changeme|placeholder",
           r"(.)\1{7}"]


@dataclass(frozen=True)
class CharacterClass:
    """Strings made of ``alphabet`` only are random if some ``window`` of them has ``bits`` of entropy a character."""

    alphabet: str
    window: int
    bits: float


DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
LETTERS = LOWER + LOWER.upper()
#: The first class that a string fits, and whose window it fills, is its own.
CLASSES = [CharacterClass(DIGITS + "abcdef", 20, 3.2), CharacterClass(DIGITS + "ABCDEF", 20, 3.2),
           CharacterClass(DIGITS + LOWER, 20, 3.6), CharacterClass(DIGITS + LOWER.upper(), 20, 3.6),
           CharacterClass(LETTERS, 20, 3.8), CharacterClass(DIGITS + LETTERS + "+/_=-", 20, 3.8),
           CharacterClass(DIGITS + "ABCDEF", 16, 3.0), CharacterClass(DIGITS + LOWER, 16, 3.5), CharacterClass(DIGITS + LOWER.upper(), 16, 3.5),
           CharacterClass(DIGITS + LETTERS + "+/_=-", 16, 3.7)]


#: Elements that a running fold appends to one list; longer ones are lists of lists.
BLOCK = 64
#: Code points in the chunks that a text is cut into before its parts are taken; a power of two.
CHUNK_BITS = 8


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, zero: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state of a fold after each of ``values``, in a time that grows with their number.

    Appending copies a list, so states are gathered in short lists.
    """
    empty = F.slice(F.array(zero), 1, 0)

    def block(values: Column, state: Column, number: Column) -> Column:
        start = F.struct(state["last"].alias("last"), empty.alias("states"))

        def add(inner: Column, value: Column) -> Column:
            return bound(step(inner["last"], value), lambda new: F.struct(
                new.alias("last"), F.array_append(inner["states"], new).alias("states")))

        return F.aggregate(F.slice(values, number * BLOCK + 1, BLOCK), start, add, lambda inner: F.struct(
            inner["last"].alias("last"), F.array_append(state["blocks"], inner["states"]).alias("blocks")))

    def all_states(values: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int"))
        start = F.struct(zero.alias("last"), F.slice(F.array(empty), 1, 0).alias("blocks"))
        return F.aggregate(numbers, start, lambda state, number: block(values, state, number), lambda state: F.flatten(state["blocks"]))

    return bound(values, all_states)


def located(text: Column, pattern: str) -> Column:
    """All leftmost matches that don't overlap, as (start, end, match); places count code points from 0."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern), F.length)
    pairs = F.filter(F.arrays_zip(between.alias("gap"), found.alias("match")), lambda p: p["match"].isNotNull())

    def spans(pairs: Column) -> Column:
        ends = running(pairs, F.lit(0), lambda at, p: at + p["gap"] + F.length(p["match"]))
        return F.zip_with(pairs, ends, lambda p, end: F.struct(
            (end - F.length(p["match"])).alias("start"), end.alias("end"), p["match"].alias("match")))

    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    return F.when(text.rlike(pattern), bound(pairs, spans)).otherwise(none)


def highest_entropy(string: Column, kind: CharacterClass) -> Column:
    """The largest Shannon entropy, in bits a character, of any window of a string of that class.

    For counts n of the characters in a window of w, it is log2(w) - sum(n * log2(n)) / w. The fold
    carries the counts and the sum.
    """
    def term(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)

    def step(state: Column, place: Column) -> Column:
        full = place["leaves"].isNotNull()
        left = F.get(state["counts"], place["leaves"])
        total = state["total"] - F.when(full, term(left) - term(left - 1)).otherwise(0.0)
        met = F.get(state["counts"], place["enters"]) - F.when(full & (place["leaves"] == place["enters"]), 1).otherwise(0)
        total = total + term(met + 1) - term(met)
        counts = F.transform(state["counts"], lambda n, i: n + (i == place["enters"]).cast("int")
                             - F.coalesce((i == place["leaves"]).cast("int"), F.lit(0)))
        least = F.when(place["full"], F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"))

    places = bound(F.transform(F.split(string, ""), lambda c: F.instr(F.lit(kind.alphabet), c) - 1), lambda characters: F.transform(
        characters, lambda c, i: F.struct(
            c.alias("enters"), F.when(i >= kind.window, F.get(characters, i - kind.window)).alias("leaves"),
            (i >= kind.window - 1).alias("full"))))
    empty = F.struct(F.array_repeat(F.lit(0), len(kind.alphabet)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(float("inf")).alias("least"))
    return F.aggregate(places, empty, step, lambda s: F.log2(F.lit(float(kind.window))) - s["least"] / kind.window)


def is_random(string: Column) -> Column:
    """Whether some window of the string is as random as its character class demands."""
    verdict = F.lit(False)
    for kind in reversed(CLASSES):
        verdict = F.when(string.rlike("^[" + kind.alphabet.replace("-", r"\-") + f"]{{{kind.window},}}$"), highest_entropy(string, kind) >= kind.bits).otherwise(verdict)
    return verdict


def with_secrets(documents: DataFrame, text: str, allowed: list[str] = ALLOWED) -> DataFrame:
    """Add ``secrets``: (start, order, kind, end) of everything found in the whole text, by place and kind.

    Known forms are always reported; ``allowed`` patterns suppress only what entropy finds. A null text
    has no secrets. An input column named ``secrets`` gives way.
    """
    content, spans = F.coalesce(F.col(text), F.lit("")), []
    for order, (kind, pattern, part, least) in enumerate([*KNOWN_FORMS, ("entropy", CANDIDATE, 0, 0)]):
        found = located(content, pattern)
        if least:
            found = F.filter(found, lambda m: F.length(F.regexp_extract(m["match"], pattern, part)) >= least)
        spans.append(F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["match"].alias("match"))))

    def reported(spans: Column, reach: Column) -> Column:
        # Candidates don't overlap each other: one that meets a neighbour in the order of starts meets a known form.
        def is_secret(s: Column, i: Column) -> Column:
            meets = (F.coalesce(F.get(reach, i - 1), F.lit(0)) > s["start"]) | F.coalesce(F.get(spans, i + 1)["start"] < s["end"], F.lit(False))
            for pattern in allowed:
                meets = meets | s["match"].rlike(pattern)
            return F.when(s["order"] < len(KNOWN_FORMS), True).when(meets, False).otherwise(is_random(s["match"]))

        return F.transform(F.filter(spans, is_secret), lambda s: F.struct(
            *[s[field].alias(field) for field in ("start", "order", "kind", "end")]))

    secrets = bound(F.array_sort(F.concat(*spans)), lambda spans: bound(reaches(spans), lambda reach: reported(spans, reach)))
    return documents.withColumn("secrets", secrets)


def reaches(spans: Column) -> Column:
    """For each of ``spans``, in the order of their starts, the largest end up to it."""
    return running(spans, F.lit(0), lambda end, s: F.greatest(end, s["end"]))


def redacted(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """The text with every secret replaced by ``mask``; secrets that overlap are replaced together."""
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << CHUNK_BITS}}}"), F.lit(0))

    def part(chunks: Column, start: Column, end: Column) -> Column:
        first = F.shiftright(start, CHUNK_BITS)
        near = F.array_join(F.slice(chunks, first + 1, F.shiftright(end, CHUNK_BITS) - first + 1), "")
        return F.substring(near, start - F.shiftleft(first, CHUNK_BITS) + 1, end - start)

    def kept(secrets: Column, reach: Column) -> Column:
        gaps = F.transform(secrets, lambda s, i: F.struct(F.coalesce(F.get(reach, i - 1), F.lit(0)).alias("start"), s["start"].alias("end")))
        last = F.struct(F.element_at(reach, -1).alias("start"), F.length(text).alias("end"))
        return F.concat(F.filter(gaps, lambda g: g["start"] <= g["end"]), F.array(last))

    def masked(secrets: Column) -> Column:
        gaps = bound(reaches(secrets), lambda reach: kept(secrets, reach))
        return bound(chunks, lambda chunks: F.array_join(F.transform(gaps, lambda g: part(chunks, g["start"], g["end"])), mask))

    return F.when(F.size(secrets) == 0, text).otherwise(bound(secrets, masked))
