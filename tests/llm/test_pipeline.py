"""The corpus pipeline over small tables of made-up texts, whole and stage by stage."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, fp string, hash string, word int, _gone_id long"
RNG = random.Random(9)
WORDS = ["".join(RNG.choices("aeioulnrst", k=RNG.randint(2, 8))) for _ in range(400)]


def good(n=150):
    return " ".join(RNG.choices(WORDS, k=n)) + "."


def bad():
    return " | ".join(w.upper() + "!!" for w in RNG.choices(WORDS, k=100))


def save(spark, folder, docs, labels, benchmark):
    rows = [(i, t, None, "s" if t else None, None, 1, None, "x", None, i) for i, t in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.fixture(scope="module")
def item():
    return good(60)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, item):
    docs = [(i, good() if i % 2 else bad()) for i in range(200)]
    labels = [(i, i % 2, None) for i in range(200)] + [(None, 1, 0), (201, None, None)]
    one, long = good(), good(30_000)
    docs += [(301, one), (302, one.replace(" ", "\n")), (303, one.replace(" ", "  ")), (305, one.upper()), (307, long), (309, item), (311, good() + " " + item)]
    path = str(tmp_path_factory.mktemp("corpus"))
    save(spark, path, docs, labels, [(1, item), (1, item), (2, None), (None, good()), (3, "")])
    return path


def ids(frame):
    return sorted(r.doc_id for r in frame.select("doc_id").collect())


def test_pipeline_keeps_clean_documents_once(spark, folder):
    tokens = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, folder).collect()}
    clean = {i for i in range(200) if i % 2}
    assert len({i for i in tokens if i < 200} ^ clean) <= 2
    # Of the copies the longest stays; passages of the benchmark go, long texts do not.
    assert {i for i in tokens if i > 300} == {303, 307}
    assert tokens[307] > 30_000


def test_stages_take_effect_on_odd_rows(spark, folder, item):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = [(None, None), (1, None), (2, ""), (3, " \n"), (4, "One two"), (4, "One two"), (5, "one TWO"), (6, item), (7, "x" * 300_000), (None, item)]
    odd = spark.createDataFrame([(i, t, *[None] * 8) for i, t in odd], docs.schema)
    stages = dict(corpus_pipeline.STAGES)
    want = {
        # A repeated row shares its id's fate, and rows without an id can't be named, so they stay.
        "exact dedup": [None, None, 3, 4, 4, 5, 6, 7],
        "near-duplicate removal": [None, None, 1, 4, 4, 6, 7],
        "benchmark decontamination": [None, None, 1, 2, 3, 4, 4, 5, 7],
    }
    for name, left in want.items():
        result = stages[name](spark, odd, folder)
        assert result.schema == docs.schema, name
        assert sorted((r.doc_id for r in result.collect()), key=lambda i: i or 0) == left, name
    scored = stages["quality classifier"](spark, odd, folder)
    assert scored.schema == docs.schema and scored.count() <= odd.count()
    assert stages["byte-level encoding"](spark, odd, folder).count() == odd.count()


def test_empty_tables(spark, tmp_path):
    save(spark, str(tmp_path), [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
