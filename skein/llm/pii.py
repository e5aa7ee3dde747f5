"""Personal data in texts: candidate spans, scored by boosted trees.

Patterns with checks find e-mail addresses, IP addresses, card and phone numbers;
these spans always stand. Wider patterns propose more spans, which may overlap
them: long tokens, shorter ones after words such as password, and digit groups. Small boosted trees judge those by their
format and by the words before them, and a threshold calibrated on labelled
examples selects what is added.

Everything runs as column expressions. A pattern's matches and the text between
them give the places of the matches in code points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds of checked spans, in the order of equal starts, with their patterns.
#: Possessive quantifiers match the same text as greedy ones here, without
#: backtracking. ``\G`` lets a match begin right where the last one ended.
CHECKED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Kinds of proposed spans. A secret is a long token, or a shorter one right after a
#: word that announces it. A number may start with a bracket and have up to four
#: separators between its digits; it ends before a group of digits that runs into letters.
PROPOSED = {
    "secret": r"(?<=[\s=:\"'])(?<=(?i:passw(?:or)?d|passphrase|pwd|key|token|secret|credentials?)[\"']?\s{0,2}(?:[=:]|is)?\s{0,2}[\"']?)"
    r"[^\s\"'=:,;<>(){}\[\]][^\s\"',;<>(){}\[\]]{2,}(?<![.:?])"
    r"|(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{16,}+",
    "number": r"(?:\(|(?<![A-Za-z0-9]))[0-9](?:[0-9]|[ ().-]{1,4}+[0-9](?![0-9]*+[A-Za-z])){6,}+(?![A-Za-z0-9])",
}
ORDER = [*CHECKED, *PROPOSED]
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Text before a candidate, the candidate, and 1 if it is to be hidden.
#: All of these examples are made up; none is a real credential or number.
EXAMPLES = [
    ('token = "', "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567", 1),
    ("TOKEN = '", "9F3CAA01B7E2D4486CC0115EAF90321BD0E7A6C4", 1),
    ("api_key=", "sk_made_up_51H8x7Qz0Lw2VbN4", 1),
    ("secret: ", "Zk3vQ9sLw0aPp81mXx72TtEe", 1),
    ("password is ", "correct7horse9battery3staple", 1),
    ("Authorization: Bearer ", "eyJhbGciOiJub25lIn0aXzEyMzQ1", 1),
    ("the access key ", "AKIDMADEUP1234567890", 1),
    ("credentials ", "f00dbabe12345678f00dbabe", 1),
    ("password: ", "tiger7lamp", 1),
    ('api_key = "', "q7Rw2nB8z4", 1),
    ("pwd=", "Blue!42", 1),
    ("secret is ", "m4ple-Syrup", 1),
    ("password ", "required", 0),
    ("password is ", "wrong", 0),
    ("the key ", "question", 0),
    ("key: ", "patience", 0),
    ("a token ", "gesture", 0),
    ("secret ", "well-kept", 0),
    ("see commit ", "3f9d2c1b7a6e5d4c3b2a19081726354433221100", 0),
    ("checksum ", "d41d8cd98f00b204e9800998ecf8427e", 0),
    ("of the ", "internationalization", 0),
    ("and then ", "thingtionthereading", 0),
    ("", "--------------------", 0),
    ("\n", "====================", 0),
    ("a ", "well-known-state-of-the-art", 0),
    ("die ", "einheitenverkeitung", 0),
    ("in ", "path/to/some/folder/name", 0),
    ("la ", "mentecionadosasque", 0),
    ("hash ", "aaaaaaaaaaaaaaaaaaaaaaaa", 0),
    ("account number ", "9000-1234-5678", 1),
    ("Account no. ", "004512349876", 1),
    ("SSN ", "900-00-1234", 1),
    ("passport ", "900012345", 1),
    ("phone ", "555 0100 200", 1),
    ("call ", "(0) 555-010-0200", 1),
    ("mobile: ", "0555 0100 4321", 1),
    ("phone ", "(555) 010-0200", 1),
    ("call ", "555 - 010 - 0200", 1),
    ("scores of ", "10 - 12 - 14 - 9", 0),
    ("rows ", "1. 2. 3. 4. 5. 6. 7", 0),
    ("tel. ", "030 555 01234", 1),
    ("card ", "4000 1234 5678 9999", 1),
    ("was ", "9807915762804490", 0),
    ("and ", "98765432101234", 0),
    ("in the year ", "2024-01-15", 0),
    ("from ", "1999 2000", 0),
    ("population ", "12345678", 0),
    ("about ", "1000000000", 0),
    ("version ", "10.4.2.1187", 0),
    ("at ", "1700000000", 0),
    ("page ", "1234567", 0),
    ("order ", "20240115 001", 0),
]
_FEATURES = ["length", "digits", "mixed", "different", "secret_word", "owner_word", "assigned"]


def _features(before: Column, text: Column) -> Column:
    """Format and context features of a candidate."""
    digits = F.length(F.regexp_replace(text, "[^0-9]", ""))
    return F.struct(
        F.length(text).cast("double").alias("length"),
        (digits / F.length(text)).alias("digits"),
        (text.rlike("[0-9]") & text.rlike("[A-Za-z]")).cast("double").alias("mixed"),
        F.size(F.array_distinct(F.split(F.substring(text, 1, 64), ""))).cast("double").alias("different"),
        before.rlike(r"(?i)(token|key|secret|passw|pwd|bearer|credential)[^.]{0,12}$").cast("double").alias("secret_word"),
        before.rlike(r"(?i)\b(card|account|acct|ssn|passport|tel|phone|call|mobile|iban)\b[^0-9]{0,12}$")
        .cast("double")
        .alias("owner_word"),
        before.rlike("[=:]\\s*[\"']?$").cast("double").alias("assigned"),
    )


def boosted_trees(rows: list[tuple[float, ...]], labels: list[int], rounds: int = 12, rate: float = 0.5) -> list[tuple]:
    """Trees of two levels, fitted to the gradient of the log loss.

    A tree is ``(feature, bound, left, right)`` with a subtree or a number on
    each side; ``left`` holds where the feature is at most the bound.
    """

    def fit(members: list[int], depth: int):
        g = sum(labels[i] - p[i] for i in members)
        h = sum(p[i] * (1 - p[i]) for i in members) + 1.0
        best, split = g * g / h + 1e-6, None
        for f in range(len(rows[0])) if depth else []:
            for bound in sorted({rows[i][f] for i in members})[:-1]:
                sides = [i for i in members if rows[i][f] <= bound], [i for i in members if rows[i][f] > bound]
                gain = sum(
                    sum(labels[i] - p[i] for i in s) ** 2 / (sum(p[i] * (1 - p[i]) for i in s) + 1.0) for s in sides
                )
                if gain > best:
                    best, split = gain, (f, bound, *sides)
        return rate * g / h if split is None else (split[0], split[1], fit(split[2], depth - 1), fit(split[3], depth - 1))

    def value(tree, row) -> float:
        while isinstance(tree, tuple):
            tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
        return tree

    margin, trees = [0.0] * len(rows), []
    for _ in range(rounds):
        p = [1 / (1 + math.exp(-m)) for m in margin]
        trees.append(fit(list(range(len(rows))), 2))
        margin = [m + value(trees[-1], r) for m, r in zip(margin, rows, strict=True)]
    # The lowest threshold that no negative example reaches, midway to the next positive one.
    highest = max(m for m, y in zip(margin, labels, strict=True) if not y)
    above = [m for m, y in zip(margin, labels, strict=True) if y and m > highest]
    return [*trees, -(highest + min(above, default=highest)) / 2]


def fit_selector(spark: SparkSession) -> list[tuple]:
    """The trees for proposed spans, and last the calibrated threshold with its sign turned."""
    rows = F.array(*[F.struct(F.lit(b).alias("b"), F.lit(t).alias("t"), F.lit(y).alias("y")) for b, t, y in EXAMPLES])
    found = spark.range(1).select(F.inline(rows)).select(_features(F.col("b"), F.col("t")).alias("f"), "y").collect()
    return boosted_trees([tuple(r.f) for r in found], [r.y for r in found])


def _margin(trees: list, features: Column) -> Column:
    def value(tree) -> Column:
        if not isinstance(tree, tuple):
            return F.lit(float(tree))
        return F.when(features[_FEATURES[tree[0]]] <= tree[1], value(tree[2])).otherwise(value(tree[3]))

    return sum((value(t) for t in trees[1:]), value(trees[0]))


def _located(df: DataFrame, text: str, kind: str, pattern: str) -> DataFrame:
    """Add column ``_<kind>``: the matches of a pattern with their places and the text before them."""
    found, parts = f"_{kind}_found", f"_{kind}_parts"
    df = df.withColumn(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    none = F.array().cast("array<string>")
    df = df.withColumn(parts, F.when(F.size(found) > 0, F.split(text, pattern, -1)).otherwise(none))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,text:string,before:string>>")

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.struct(
            start.alias("start"),
            F.lit(ORDER.index(kind)).alias("rank"),
            end.alias("end"),
            x["match"].alias("text"),
            F.substring(x["gap"], -32, 32).alias("before"),
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(
        F.slice(parts, 1, F.size(found)), found, lambda g, m: F.struct(g.alias("gap"), m.alias("match"))
    )
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return df.withColumn(f"_{kind}", F.aggregate(pairs, start, step, lambda s: s["spans"])).drop(found, parts)


def _valid(kind: str, text: Column) -> Column:
    digits = F.regexp_replace(text, "[^0-9]", "")
    if kind == "ip":
        return text.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def personal_data(docs: DataFrame, text_col: str = "text", out_col: str = "pii") -> DataFrame:
    """Add the spans of personal data of each text as ``out_col``.

    It is an array of ``(start, rank, end, kind, checked)`` in the order of
    ``start``, then of the kinds in ``ORDER``; places are code points, ``end``
    exclusive. Null and empty texts have an empty array. Spans of different
    kinds may overlap. All columns and rows are kept; a column already named
    ``out_col`` is replaced.
    """
    trees = fit_selector(docs.sparkSession)
    out = docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    for kind, pattern in (CHECKED | PROPOSED).items():
        out = _located(out, "_text", kind, pattern)
    spans = []
    for kind in ORDER:
        if kind in CHECKED:
            chosen = F.filter(f"_{kind}", lambda s: _valid(kind, s["text"]))
        else:
            judged = F.transform(f"_{kind}", lambda s: F.struct(s.alias("s"), _features(s["before"], s["text"]).alias("f")))
            chosen = F.transform(F.filter(judged, lambda c: _margin(trees, c["f"]) > 0), lambda c: c["s"])
        spans.append(
            F.transform(
                chosen,
                lambda s: F.struct(
                    s["start"].alias("start"),
                    s["rank"].alias("rank"),
                    s["end"].alias("end"),
                    F.lit(kind).alias("kind"),
                    F.lit(kind in CHECKED).alias("checked"),
                ),
            )
        )
    return out.withColumn(out_col, F.array_sort(F.concat(*spans))).drop("_text", *[f"_{k}" for k in ORDER])


def as_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets.

    Overlapping spans are replaced as one, by the kind that starts first. Null
    texts stay null.
    """
    text, spans = F.col(text_col), F.col("_pii")

    def step(done: Column, s: Column) -> Column:
        new = s["start"] >= done["at"]
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        more = F.array(gap, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(new, F.concat(done["parts"], more)).otherwise(done["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    hidden = F.aggregate(
        spans, start, step, lambda d: F.concat(F.array_join(d["parts"], ""), F.substring(text, d["at"] + 1, F.length(text)))
    )
    return (
        personal_data(docs, text_col, "_pii")
        .withColumn(text_col, F.when(F.size(spans) > 0, hidden).otherwise(text))
        .drop("_pii")
    )
