"""Every stage of the corpus pipeline on small made-up documents with NULLs, repeats and planted cases, and on an empty table."""

from __future__ import annotations

import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    pick = random.Random(12)
    words = ["".join(pick.choices("abdeilmnorstu", k=pick.randint(2, 8))) for _ in range(900)]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    question = "If a baker sells 12 small loaves for 3 coins each and 5 large cakes for 8 coins each how many coins does he earn in one day"
    texts = {i: prose(120) for i in range(60)}
    texts |= {60: texts[5] + " end", 61: texts[6], 62: f"{prose(60)} {question} {prose(60)}", 63: "too short", 64: None, 65: "",
              66: f"{prose(80)} write to ann.lee7@example.com today {prose(30)}"}
    rows = [(i, t, "en" if i % 7 else None, None, len(t or "")) for i, t in texts.items()]
    rows += [rows[1], rows[1], (None, texts[2], "en", "s", None), (None, None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.createDataFrame(rows, COLUMNS), folder


def ids(df) -> list:
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_each_stage_takes_odd_rows(spark, corpus):
    docs, folder = corpus
    stages = dict(pipeline.STAGES)
    kept = ids(stages["quality_rules"](spark, docs, folder))
    assert not {63, 64, 65} & set(kept) and len(kept) > 50
    unique = ids(stages["near_duplicates"](spark, docs, folder))
    assert unique == [i for i in range(67) if i not in (60, 61)] + [None, None]
    assert ids(stages["benchmark_decontamination"](spark, docs, folder)) == [i for i in ids(docs) if i != 62]
    hidden = stages["personal_data"](spark, docs, folder)
    assert ids(hidden) == ids(docs) and hidden.columns == docs.columns and hidden.where("text like '%ann.lee7%'").count() == 0
    assert stages["packing"](spark, docs, folder).where("start = 0").count() == docs.count()


def test_the_whole_pipeline(spark, corpus):
    docs, folder = corpus
    docs.write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    packed = {r.doc_id for r in pipeline.run(spark, folder).collect()}
    assert len(packed) > 50 and not packed & {60, 61, 62, 63, 64, 65}


def test_each_stage_takes_an_empty_table(spark, corpus):
    for _, stage in pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], COLUMNS), corpus[1]).count() == 0
