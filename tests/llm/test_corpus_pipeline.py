"""Every stage of the corpus pipeline on odd tables, made up here."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline as cp

random = np.random.default_rng(8)
WORDS = {lang: ["".join(random.choice(list(letters), random.integers(3, 9))) for _ in range(200)] for lang, letters in (("aa", "abcdefgh"), ("zz", "qrstuvwxyz"))}
EXTRA = "score string, rejected int, lang_pred string, secrets string, doc_id_2 int, component_id string, `a.b` string, print int"


def prose(lang: str, words: int = 60) -> str:
    return " ".join(random.choice(WORDS[lang], words))


ITEM, COPY = prose("aa", 20), prose("zz", 80)
TEXTS = [(None, ITEM + " " + prose("aa")), (1, prose("aa") + " " + ITEM), (None, COPY), (2, COPY), (2, COPY), (3, None), (None, ""), (4, "12 34"), (5, 'x password = "Zx81bQ77kk" ' + prose("aa")),
         (None, prose("zz", 3000)), *[(10 + i, prose(("aa", "zz")[i % 2])) for i in range(60)]]


@pytest.fixture(scope="module")
def docs(spark):
    """Null and repeated doc_ids, missing languages, and columns named like those that operators add."""
    rows = [(i, t, None if n % 7 == 0 else "aa" if n % 2 else "zz", "s", 1, "1", 2, "3", "4", 5, "6", "7", 8) for n, (i, t) in enumerate(TEXTS)]
    rows = [(*r[:2], "zz" if r[1] and set(r[1][:3]) & set("qrstuvwxyz") and r[2] else r[2] and "aa", *r[3:]) for r in rows]
    return spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, source string, n_chars int, {EXTRA}").repartition(3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("items"))
    spark.createDataFrame([(1, ITEM), (2, None), (None, "")], "item_id bigint, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    return path


def texts(df) -> Counter:
    return Counter((r.doc_id, r.text) for r in df.collect())


def dropped(stage, spark, docs, folder) -> Counter:
    kept = stage(spark, docs, folder)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    for row in kept.limit(5).collect():
        assert tuple(row)[5:] == ("1", 2, "3", "4", 5, "6", "7", 8)
    return texts(docs) - texts(kept)


def test_languages(spark, docs, folder):
    assert dropped(cp.keep_known_languages, spark, docs, folder) == Counter([(3, None), (None, ""), (4, "12 34")])
    assert {r.lang for r in cp.keep_known_languages(spark, docs, folder).collect()} == {"aa", "zz"}


def test_one_of_each_group_stays(spark, docs, folder):
    gone = dropped(cp.keep_one_of_near_copies, spark, docs, folder)
    assert sum(n for (_, text), n in gone.items() if text == COPY) == 2
    assert sum(gone.values()) == 3 and all(text in (COPY, None, "") for _, text in gone)


def test_leaks_without_doc_id_go_too(spark, docs, folder):
    assert dropped(cp.drop_benchmark_leaks, spark, docs, folder) == Counter(TEXTS[:2])


def test_secrets_are_masked(spark, docs, folder):
    gone = dropped(cp.mask_secrets, spark, docs, folder)
    assert TEXTS[8] in gone and not any("Zx81bQ77kk" in (r.text or "") for r in cp.mask_secrets(spark, docs, folder).collect())
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in cp.mask_secrets(spark, docs, folder).collect())


def test_every_row_is_packed_and_nothing_gives_nothing(spark, docs, folder):
    packed = cp.pack_sequences(spark, docs, folder).collect()
    assert sum(r.start == 0 for r in packed) == len(TEXTS)
    for _, stage in cp.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n_bytes": [batch.nbytes]})

    docs = spark.range(0, 4000, 1, 1).selectExpr("id AS doc_id", "repeat('word ', 1000) AS text")
    found = [r.n_bytes for r in cp.set_apart(docs).mapInArrow(sizes, "n_bytes bigint").collect()]
    assert sum(found) > 19_000_000 and max(found) < 5_000_000
