"""Secrets in texts: checked patterns, and strings that look random.

Patterns find assignments to words such as password, access key ids and long
hexadecimal strings; these spans always stand. Further candidates are all long
runs of letters, digits and the signs of base64. A window slides over each
candidate, and the counts of its characters are updated by the one that enters
and the one that leaves, which gives the Shannon entropy of every window. A
candidate is taken if a window exceeds the bound of its character class, unless
the allow-list has it.

Everything runs as column expressions, in time that grows with the length of the
text and not with the square of the number of matches.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VALUE = "[A-Za-z0-9+/_.=-]"
_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: Kinds of checked spans, in the order of equal starts, with their patterns.
CHECKED = {
    "assign": f"{_ASSIGN}{_VALUE}++",
    "access": "AKIA[A-Z0-9]{16,}+",
    "hex": "[0-9a-f]{24,}+",
}
#: One of these is in every text with an assignment, letter case aside.
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: The kind of spans that entropy adds.
RANDOM = "random"
ORDER = [*CHECKED, RANDOM]

#: Characters of a window, and of the shortest candidate.
WINDOW = 20
#: Characters of candidates, by class: digits, further hexadecimal digits, all others.
CLASSES = ("0123456789", "abcdefABCDEF", "ghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ+/_=-")
ALPHABET = "".join(CLASSES)
#: Bits a character that a window must reach, by the widest class it has characters of.
#: Windows of digits only are numbers, whatever their entropy.
BOUNDS = (math.inf, 3.0, 3.75)
#: Candidates that are no secrets, as patterns of the whole string.
ALLOWED = (
    "[^0-9]*",  # words, names and lines
    "[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUIDs
    "(?:[A-Za-z]*[0-9]{0,4}[+/_=-]+)*[A-Za-z]*[0-9]{0,4}",  # paths and names with short numbers
    ".*(?:EXAMPLE|example|xxxx|XXXX|0123456789|abcdefgh|ABCDEFGH).*",  # placeholders and alphabets
)

_BITS = 1_000_000
_BLOCK = 128


def _weight(count: int) -> int:
    """What a character that occurs ``count`` times takes from a window's entropy, in millionths of a bit."""
    return round(_BITS * count * math.log2(count)) if count else 0


def _running(values: Column) -> Column:
    """Running sums of a short array."""
    none = F.array().cast("array<int>")
    return F.aggregate(values, none, lambda done, v: F.array_append(done, v + F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0))))


def _running_sums(df: DataFrame, values: str, out: str) -> DataFrame:
    """Add the running sums of the int array ``values``, made in blocks so that long arrays take no longer an item."""
    blocks, last = f"{out}_blocks", f"{out}_last"
    first = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_BLOCK))
    df = df.withColumn(blocks, F.transform(first, lambda i: _running(F.slice(values, i, _BLOCK))))
    df = df.withColumn(last, _running(F.transform(blocks, lambda b: F.coalesce(F.try_element_at(b, F.lit(-1)), F.lit(0)))))
    moved = F.zip_with(blocks, last, lambda b, end: F.transform(b, lambda x: x + end - F.element_at(b, -1)))
    return df.withColumn(out, F.flatten(moved)).drop(blocks, last)


def _located(df: DataFrame, text: str, kind: str, pattern: str, possible: Column) -> DataFrame:
    """Add column ``_<kind>``: the matches of a pattern, with their places in code points.

    ``possible`` is a quick test that every text with a match passes.
    """
    found, steps, ends = f"_{kind}_found", f"_{kind}_steps", f"_{kind}_ends"
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    df = df.withColumn(found, F.when(possible, matches).otherwise(F.array().cast("array<string>")))
    between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    lengths = F.zip_with(between, found, lambda gap, match: F.length(gap) + F.length(match))
    df = df.withColumn(steps, F.when(F.size(found) > 0, lengths).otherwise(F.array().cast("array<int>")))
    df = _running_sums(df, steps, ends)
    spans = F.zip_with(
        ends,
        found,
        lambda end, match: F.struct(
            (end - F.length(match)).alias("start"), F.lit(ORDER.index(kind)).alias("rank"), end.alias("end"), match.alias("text")
        ),
    )
    return df.withColumn(f"_{kind}", spans).drop(found, steps, ends)


def looks_random(text: Column) -> Column:
    """Whether a window of ``text`` has more entropy than its class of characters allows.

    ``text`` has at least ``WINDOW`` characters, all of them in ``ALPHABET``.
    """
    weights = F.array(*[F.lit(_weight(c)) for c in range(WINDOW + 1)])
    symbols = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    leaving = F.slice(F.concat(F.array_repeat(F.lit(0), WINDOW), symbols), F.lit(1), F.size(symbols))
    steps = F.zip_with(symbols, leaving, lambda i, o: F.struct(i.alias("in"), o.alias("out")))
    hexadecimal = len(CLASSES[0]) + len(CLASSES[1])
    full = round(_BITS * WINDOW * math.log2(WINDOW))

    def weight(count: Column) -> Column:
        return F.element_at(weights, count + 1)

    def slide(state: Column, step: Column) -> Column:
        enters, leaves = step["in"], step["out"]
        out = F.when(leaves > 0, F.element_at(state["counts"], F.greatest(leaves, F.lit(1)))).otherwise(0)
        into = F.element_at(state["counts"], enters) - (enters == leaves).cast("int")
        freed = F.when(leaves > 0, weight(F.greatest(out, F.lit(1)) - 1) - weight(out)).otherwise(0)

        def members(name: str, low: int) -> Column:
            return (state[name] + (enters > low).cast("int") - (leaves > low).cast("int")).alias(name)

        return F.struct(
            F.transform(
                state["counts"], lambda c, i: c + (i + 1 == enters).cast("int") - (i + 1 == leaves).cast("int")
            ).alias("counts"),
            (state["taken"] + freed + weight(into + 1) - weight(into)).alias("taken"),
            members("letters", len(CLASSES[0])),
            members("others", hexadecimal),
            (state["seen"] + 1).alias("seen"),
            (state["random"] | _over(state)).alias("random"),
        )

    def _over(state: Column) -> Column:
        entropy = F.lit(full) - state["taken"]
        bound = F.when(state["others"] > 0, round(_BITS * WINDOW * BOUNDS[2])).when(
            state["letters"] > 0, round(_BITS * WINDOW * BOUNDS[1])
        )
        return (state["seen"] >= WINDOW) & F.coalesce(entropy >= bound, F.lit(False))

    start = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"),
        F.lit(0).alias("taken"),
        F.lit(0).alias("letters"),
        F.lit(0).alias("others"),
        F.lit(0).alias("seen"),
        F.lit(False).alias("random"),
    )
    return F.aggregate(steps, start, slide, lambda s: s["random"] | _over(s))


def secrets(
    docs: DataFrame, text_col: str = "text", out_col: str = "secrets", allowed: Sequence[str] = ALLOWED
) -> DataFrame:
    """Add the spans of secrets in each text as ``out_col``.

    It is an array of ``(start, rank, end, kind, checked)`` in the order of
    ``start``, then of the kinds in ``ORDER``; places are code points, ``end``
    exclusive. ``allowed`` has patterns of whole strings that entropy must not add;
    checked spans stay whatever it says. An added span may overlap a checked one.
    Null and empty texts have an empty array. All rows and columns are kept,
    repeated rows too; a column already named ``out_col`` is replaced.
    """
    df = docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    df = _located(df, "_text", RANDOM, rf"(?<![\w+/=-])[\w+/=-]{{{WINDOW},}}+", F.lit(True))
    # Access keys and hexadecimal strings lie within such a run of characters.
    long_runs = F.size(f"_{RANDOM}") > 0
    folded = F.lower("_text")
    named = reduce(Column.__or__, [F.contains(folded, F.lit(n)) for n in _NAMES])
    for kind, possible in {"assign": named, "access": long_runs, "hex": long_runs}.items():
        df = _located(df, "_text", kind, CHECKED[kind], possible)
    harmless = "^(?:" + "|".join(f"(?:{p})" for p in allowed) + ")$" if allowed else "^$"
    chosen = {
        "assign": F.filter("_assign", lambda s: s["text"].rlike(f"^{_ASSIGN}{_VALUE}{{6,}}$")),
        "access": F.col("_access"),
        "hex": F.col("_hex"),
        RANDOM: F.filter(f"_{RANDOM}", lambda s: ~s["text"].rlike(harmless) & looks_random(s["text"])),
    }
    spans = [
        F.transform(
            found,
            lambda s: F.struct(
                s["start"].alias("start"),
                s["rank"].alias("rank"),
                s["end"].alias("end"),
                F.lit(kind).alias("kind"),
                F.lit(kind in CHECKED).alias("checked"),
            ),
        )
        for kind, found in chosen.items()
    ]
    return df.withColumn(out_col, F.array_sort(F.concat(*spans))).drop("_text", *[f"_{k}" for k in ORDER])
