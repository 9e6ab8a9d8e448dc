"""Fill-in-the-middle texts against a plain description of them, on texts made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import fill_in_middle

TEXTS = [None, "", "one line", "one\n", "\n", "\n\n\n", "a\nb\nc\nd", "é\r\nü\n x\nend\n", "holds <M> itself\nand more", "ends with <\nS>\nP>",
         *[f"line {k}\n" * k + "<" for k in range(2, 40)], "long line " * 20000 + "\n" + "x\n" * 30000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, output string, n int")


def expected(i, text):
    lines = (text or "").split("\n")
    lines = [line + "\n" for line in lines[:-1]] + [line for line in lines[-1:] if line]
    h = hashlib.sha256(f"7:{i}".encode()).hexdigest()
    h1, h2, _, h4 = (int(h[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text or ""
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    p, m, s = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h4 % 100 < 50:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_texts_are_cut_at_lines_and_can_be_rebuilt(docs):
    found = fill_in_middle.fill_in_middle(docs).withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form")))
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(TEXTS) and {r.form for r in rows.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(i, text)
        assert r.back == (text or "")


def test_rate_and_order_are_parameters(docs):
    plain = fill_in_middle.fill_in_middle(docs, rate=0)
    assert plain.where("form != 'plain' or prefix_chars is not null").count() == 0
    forms = fill_in_middle.fill_in_middle(docs, spm=0).groupBy("form").count().collect()
    assert {r.form for r in forms} == {"plain", "psm"}


def test_rows_without_id_repeated_rows_and_empty_tables(spark, docs):
    rows = spark.createDataFrame([(None, "a\nb\n"), (3, "x\ny"), (3, "x\ny"), (None, None)], "doc_id int, text string")
    found = fill_in_middle.fill_in_middle(rows).collect()
    assert len(found) == 4 and len({r.output for r in found if r.doc_id == 3}) == 1
    assert fill_in_middle.fill_in_middle(docs.where(F.lit(False))).count() == 0
