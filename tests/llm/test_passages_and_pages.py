import random

import numpy as np

from skein.llm import decontaminate, html_text

_rng = random.Random(4)
_VOCABULARY = ["".join(_rng.choice("abcdefghijklmnop") for _ in range(_rng.randint(2, 9))) for _ in range(500)]


def _words(n):
    return " ".join(_rng.choice(_VOCABULARY) for _ in range(n))


def test_passages_with_edits_are_found(spark):
    items = [(i, _words(30)) for i in range(6)] + [(6, None), (7, ""), (8, "short")]
    passage = items[2][1]
    edited = passage[:20] + "zz" + passage[25:90] + passage[92:]
    texts = [
        f"{_words(50)} {passage} {_words(50)}", passage.upper().replace(" ", "\n"), f"{_words(9)} {edited}",
        _words(400), None, "", passage[: len(passage) // 2], f"{passage} {_words(20)} {passage} {items[0][1]}",
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.benchmark_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(0, 2), (1, 2), (2, 2), (7, 0), (7, 2), (7, 2)]
    for r in rows:
        if r.edits == 0:
            assert texts[r.doc_id][r.start : r.end].lower().replace("\n", " ") == items[r.item_id][1]
    sliced = decontaminate.benchmark_passages(docs, benchmark, slice_chars=300).collect()
    assert sorted(map(tuple, sliced)) == sorted(map(tuple, rows))
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert decontaminate.benchmark_passages(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_edit_distance_matches_brute_force():
    passage, text = _words(12), _words(40)
    text = text[:100] + passage[:30] + passage[31:50] + "q" + passage[50:] + text[100:]
    finder = decontaminate.PassageFinder([(0, passage)], 6, 0.08)
    found = finder.find(decontaminate._codes(text))
    row = np.zeros(len(text) + 1, int)  # edits of the passage so far, against text that ends here
    for i, c in enumerate(passage, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = np.array(new)
    assert [f[3] for f in found] == [row.min()] == [2]


def test_regions_stay_in_their_document(spark):
    passage = _words(30)
    texts = [_words(50), passage[2:] + " " + _words(50), _words(20) + " " + passage[:90], passage[90:] + " " + _words(20), ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    rows = decontaminate.benchmark_passages(docs, benchmark).collect()
    assert [(r.doc_id, r.start, r.edits) for r in rows] == [(1, 0, 2)]
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == {0, 2, 3, 4}


def test_contaminated_rows_go_whatever_their_id(spark):
    passage, clean = _words(30), _words(50)
    rows = [(None, passage), (1, clean), (1, clean + " " + passage), (1, clean), (2, None), (2, ""), (None, clean), (3, passage), (3, passage)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(1, passage), (2, _words(20))], "item_id long, text string")
    want = sorted([(1, clean, "x"), (1, clean, "x"), (2, None, "x"), (2, "", "x"), (None, clean, "x")], key=str)
    for options in ({}, {"slice_chars": 100}):
        assert sorted(map(tuple, decontaminate.drop_contaminated(docs, benchmark, **options).collect()), key=str) == want
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_amount_of_white_space_is_no_edit(spark):
    passage = _words(30)
    texts = ["  \n\n" + passage.replace(" ", "\n    ") + "  end", passage, _words(9) + "   " + passage.replace(" ", "  ")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, passage), (2, passage.replace(" ", " \t") + "\n")], "item_id long, text string")
    rows = decontaminate.benchmark_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in rows) == [(d, i, 0) for d in range(3) for i in (1, 2)]
    assert all(texts[r.doc_id][r.start : r.end].split() == passage.split() for r in rows)


PAGE = """<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<div class="ad">Buy this fine thing now for very little money today.</div>
<article><h1>A title</h1><p>First   <b>bold</b> &amp; plain<br>text, with a few more words in it.</p><p>Short.</p></article>
<div class="comments"><p>I disagree with all of this, said a reader at some length.</p></div>
<form>Your mail <input></form><footer>&copy; somebody, all rights reserved</footer></body></html>"""


def test_main_text(spark):
    pages = [(1, PAGE), (2, None), (3, ""), (4, "just text"), (5, "<p>Unclosed <b>markup"), (6, "<" * 5000), (7, "<!-- x")]
    out = dict(html_text.extract_text(spark.createDataFrame(pages, "page_id long, html string")).collect())
    assert out[1] == "A title\n\nFirst bold & plain text, with a few more words in it.\n\nShort."
    assert (out[2], out[3], out[4], out[5], out[7]) == ("", "", "just text", "Unclosed markup", "")


def test_unclosed_head_and_empty_svg_hide_no_text(spark):
    pages = [
        (1, "<html><head><title>T</title><body><article><p>The text.</p></article>"),
        (2, '<article><p>Before.</p><svg class="i"/><p>After.</p><svg><text>x</text></svg><p>End.</p></article>'),
    ]
    out = dict(html_text.extract_text(spark.createDataFrame(pages, "page_id long, html string")).collect())
    assert out == {1: "The text.", 2: "Before.\n\nAfter.\n\nEnd."}


def test_pages_that_do_not_mark_their_content(spark):
    menu = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>All the news</a></li></ul>"
    short, long, remark = _words(12), _words(60), _words(80)
    page = (
        f"<body>{menu}<p>{long}</p><p>{short}</p><p>{short}</p><p>{long}</p>{menu}"
        f"<div class='comments'><p>{remark}</p><p>Yes.</p></div><footer>{remark}</footer></body>"
    )
    pages = [(1, page), (2, f"{menu}<p>{long}</p><p>{short}</p>")]
    out = dict(html_text.extract_text(spark.createDataFrame(pages, "page_id long, html string")).collect())
    assert out == {1: "\n\n".join([long, short, short, long]), 2: f"{long}\n\n{short}"}


def test_names_of_elements(spark):
    long, other, remark, advert = _words(60), _words(45), _words(70), _words(9)
    pages = [
        f'<div class="content no-sidebar"><p>{long}</p><p>{other}</p></div>',
        f'<div id="page" class="with-related"><p>{long}</p><p>{other}</p></div>',
        f'<article><p>{long}<p class="advert">{advert}<p>{other}</article>',
        f'<main><p>{long}</p><p>{other}</p></main><ul><li class="comment">{remark}<li class="comment">{advert}</ul>',
        f'<body class="menu"><div class="site-header">{advert}</div><p>{long}</p><p>{other}</p><div id=comments_list>{remark}</div>',
        f'<div class="header"><article><p>{long}</p><div class="ad-slot"><p>{remark}</p></div></p></section><p>{other}</p></article></div>',
    ]
    rows = [(p, i, "x") for i, p in enumerate(pages)]
    out = html_text.extract_text(spark.createDataFrame([*rows, rows[0]], "html string, page_id long, text string"))
    assert sorted(map(tuple, out.collect())) == [(i, f"{long}\n\n{other}") for i in (0, *range(len(pages)))]
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_tree_uses_link_density():
    def features(tree):
        return {tree[0]} | features(tree[2]) | features(tree[3]) if isinstance(tree, tuple) else set()

    rows = np.array(html_text.EXAMPLES, float)
    assert 1 in features(html_text.train_tree(rows[:, :-1], rows[:, -1]))
