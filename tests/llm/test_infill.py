"""Fill-in-the-middle texts against plain string slicing, and back."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from parley.llm import infill

TEXTS = [None, "", "\n", "a", "a\nb", "eins\nzwei\r\n\ndrei\n", "é\n🙂\n" * 50, "has <P> in it\nx", "x\n<M>", "<\nS>\n<P\n", "x y\x0bz\n" * 3, "wort " * 50_000 + "\nb\n" * 100]


def plain(i, text, percent, suffix_first):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return text, "plain", len(units), None, None
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    first, middle, last = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < suffix_first else "psm"
    out = f"<S>{last}<P>{first}<M>{middle}" if form == "spm" else f"<P>{first}<S>{last}<M>{middle}"
    return out, form, len(units), len(first), len(middle)


@pytest.mark.parametrize(("percent", "suffix_first"), [(100, 50), (60, 0), (0, 50)])
def test_texts_are_cut_moved_and_restored(spark, percent, suffix_first):
    rows = [(i * 12 + k, t) for i in range(8) for k, t in enumerate(TEXTS)] + [(None, "a\nb\nc"), (5, TEXTS[5])]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("output", "restored", "form")})
    out = infill.restore_texts(infill.fill_in_middle(table, percent=percent, suffix_first_percent=suffix_first))
    got = sorted((tuple(r) for r in out.collect()), key=str)
    want = [(i, *plain(i, t, percent, suffix_first), t or "") for i, t in rows]
    assert got == sorted(want, key=str)
    assert infill.restore_texts(infill.fill_in_middle(table.limit(0))).count() == 0


@pytest.mark.parametrize("marks", [("<P>", "<P>", "<M>"), ("x", "x", "y"), ("", "<S>", "<M>"), ("<a<", "<b", "c"), ("ab", "abc", "d")])
def test_sentinels_that_could_be_mistaken_are_refused(spark, marks):
    with pytest.raises(ValueError, match="sentinels"):
        infill.fill_in_middle(spark.createDataFrame([], "doc_id long, text string"), sentinels=marks)
