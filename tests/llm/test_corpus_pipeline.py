"""Pipeline stages on repeated rows, rows without an id and empty tables. All texts are made up for the tests."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from deskpulse.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed, words=90):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(["river", "of", "the", "stone", "and", "light", "walks", "under", "seven", "old", "bridges"]) + rnd.choice(["", "s", "."]) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, _prose(1000, 40))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_rows_are_judged_by_themselves(spark, folder):
    copy, quoting = _prose(1), _prose(2) + " " + _prose(1000, 40)
    rows = [(7, copy, "en", "a", 1)] * 3 + [(None, copy, "en", "a", 1), (None, quoting, "en", "b", 1), (None, "too short", "en", None, 1), (None, None, None, None, None)]
    rows += [(100 + i, _prose(10 + i), "en", "a", 1) for i in range(30)]
    docs = spark.createDataFrame(rows, SCHEMA)

    def texts(stage):
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        return [r.text for r in out.collect()]

    good = texts(corpus_pipeline.keep_good)
    assert "too short" not in good and None not in good and good.count(copy) == 4 and len(good) == 35
    single = texts(corpus_pipeline.keep_one_of_each)
    assert single.count(copy) == 1 and len(single) == len(rows) - 3
    clean = texts(corpus_pipeline.keep_uncontaminated)
    assert quoting not in clean and len(clean) == len(rows) - 1


def test_stages_on_an_empty_table(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_few_rejected_rows_move_no_documents(spark, folder, capsys):
    docs = spark.createDataFrame([(i, _prose(i), "en", "a", 1) for i in range(5)], SCHEMA)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        corpus_pipeline.keep_uncontaminated(spark, docs, folder).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_documents_in_files_are_not_stored_again(spark, folder, tmp_path):
    spark.createDataFrame([(i, _prose(i), "en", "a", 1) for i in range(5)] + [(5, "too short", "en", "a", 1)], SCHEMA).write.parquet(f"{tmp_path}/documents")
    work = Path(checkpoint_root(spark).removeprefix("file:")) / "deskpulse"
    before = set(work.glob("*"))
    assert corpus_pipeline.keep_good(spark, spark.read.parquet(f"{tmp_path}/documents"), folder).count() == 5
    stored = [path for path in work.glob("*") if path not in before]
    assert stored and not any("text" in spark.read.parquet(str(path)).columns for path in stored)


def test_rows_repeated_since_they_were_read_are_judged_singly(spark, folder, tmp_path):
    spark.createDataFrame([(i, _prose(i), "en", "a", 1) for i in range(5)], SCHEMA).write.parquet(f"{tmp_path}/documents")
    twice = spark.read.parquet(f"{tmp_path}/documents").withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))
    assert corpus_pipeline.keep_one_of_each(spark, twice, folder).count() == 5
