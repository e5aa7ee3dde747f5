import re

from pyspark.sql import functions as F

from skein.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Addresses, numbers and keys in these texts are made up for the test.
TEXTS = [
    None, "", "no data here", "🙂 mail a.b+c@mail.example.com, or x@y", "a@b.c.d%x@y.z@w.v", "@a.b c@d..e f@g.h.",
    "1.2.3.4.5.6.7.8 and 300.1.1.1 and 0255.001.1.1", "4111 1111 1111 1111 and 4111-1111-1111-1112 4111111111111111",
    "+1 (407) 555-7710, +12 34, +1......5550100200", "1234567890 1234567890 1234567890", "9" * 20_000,
    "x" * 50_000 + "@", 'token = "0123456789abcdef0123456789abcdef01234567" end', "漢字 1.1.1.1 漢 2.2.2.2",
    "++1 555 010 0200+1 555 010 0201",
]


def _luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0


def _expected(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and _luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x for _, _, x in sorted(out))


def test_checked_spans_match_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "pii long, text string").withColumnRenamed("pii", "doc_id")
    found = pii.personal_data(docs.withColumn("pii", F.lit("clash")))
    rows = found.select("doc_id", pii.as_text(F.filter("pii", lambda s: s["checked"])).alias("spans")).collect()
    assert {r.doc_id: r.spans for r in rows} == {i: _expected(t) for i, t in enumerate(TEXTS)}


def test_secrets_are_added_and_plain_words_are_not(spark):
    texts = [(0, TEXTS[12]), (1, "an extraordinarily-long-word here and 9807915762804490 too")]
    rows = pii.personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [[s.kind for s in r.pii] for r in sorted(rows)] == [["secret"], []]


def test_short_secrets_and_spaced_numbers_are_hidden_whole(spark):
    # All of these are made up for the test.
    texts = {
        "password: hunter2pass.": "password: [SECRET].",
        'api_key = "k9Zp4vQ1x7" end': 'api_key = "[SECRET]" end',
        "call 212 - 555 - 0142 now": "call [NUMBER] now",
        "Phone (212) 555-0142.": "Phone [NUMBER].",
        "call 212-555-0142 3rd floor": "call [NUMBER] 3rd floor",
        "call (0) 555-010-0200": "call [NUMBER]",
        "The password is needed, the key point is clear.": "The password is needed, the key point is clear.",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = dict(pii.redact(docs).collect())
    assert [out[i] for i in range(len(texts))] == list(texts.values())


def test_redaction(spark):
    texts = [(0, "Mail a@b.cd or call +1 (407) 555-7710."), (1, None), (2, ""), (3, "漢 1.1.1.1"), (4, "clean")]
    out = dict(pii.redact(spark.createDataFrame(texts, "doc_id long, text string")).collect())
    assert out == {0: "Mail [EMAIL] or call [PHONE].", 1: None, 2: "", 3: "漢 [IP]", 4: "clean"}
