"""Rearranged texts against a plain Python version and reference SQL."""

from __future__ import annotations

import hashlib
import os
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from venuespread.llm import fill_in_middle as fim

TEXTS = [None, "", " ", "a", "é", "Straße né ЖУК 😀x😀 ab\nc\r\n", "has a <P> mark", "half a mark <P and S> M>", "word " * 20_000, "😀é" * 500, *[f"text {i} – über {i * i}" for i in range(120)]]
ROWS = [*enumerate(TEXTS), (5, TEXTS[5]), (None, "no id"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns named like those of the result."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in ROWS], "doc_id bigint, text string, form string, h1 int").repartition(3)


def expected(doc_id, text, unit):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text) if unit == "word" else list(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    one, two = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["word", "character"])
def test_cuts_and_restores_every_text(docs, unit):
    found = fim.fill_in_middle(docs, unit=unit).withColumn("restored", fim.restored_text(F.col("form"), F.col("output"))).collect()
    order = lambda rows: sorted(rows, key=repr)
    assert order(tuple(r)[:-1] for r in found) == order((i, *expected(i, t, unit)) for i, t in ROWS)
    assert order((r.doc_id, r.restored) for r in found) == order((i, t or "") for i, t in ROWS)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_character_index_converts_cuts_both_ways():
    text = "aé😀b–c" * 3
    index = fim.CharacterIndex.of(np.frombuffer(text.encode(), np.uint8))
    cuts = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert index.characters(cuts).tolist() == list(range(len(text) + 1))
    assert index.bytes(np.arange(len(text) + 1)).tolist() == cuts.tolist()


def test_no_documents(docs):
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(folder, 'documents.parquet')}'")
    assert sorted(map(tuple, fim.middle_filling_documents(spark, folder).collect())) == sorted(db.execute(fim.MIDDLE_FILLING_DOCUMENTS_SQL).fetchall())
