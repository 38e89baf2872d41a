"""All corpus stages in a row, on a small table with odd rows."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `a.b` int, target string"


def write(spark, folder, rows, labels):
    texts = [(i, t, "en", s, len(t or ""), i and int(i), "kept") for i, t, s in rows]
    spark.createDataFrame(texts, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_on_odd_rows(spark, tmp_path):
    pick = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    text = lambda n: " ".join(pick.sample(words, n))
    shared = text(70)
    rows = [(i, text(pick.randrange(80, 200)), ["a", "b", None][i % 3]) for i in range(60)]
    rows += [(100 + i, f"{text(90)} {shared} {text(90)}", "a") for i in range(3)]  # a passage they share
    rows += [(200 + i, rows[5][1], "b") for i in range(4)]  # copies
    rows += [(300, None, "a"), (301, "", None), (302, "too short", "b"), (303, "same words " * 4000, "a"), (304, text(2900), "b")]
    base = write(spark, tmp_path / "some", rows, [(i, int(i % 7 > 0), 0) for i in range(60)])

    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, base).toArrow())
        assert docs.columns == columns
        left[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert not left["quality rules"].keys() & {300, 301, 302, 303}
    assert len(left["near duplicates"].keys() & {5, 200, 201, 202, 203}) == 1
    assert sum(shared in t for t in left["repeated passages"].values()) == 1
    assert left["repeated passages"].keys() == left["near duplicates"].keys()
    tokens = corpus_pipeline.run(spark, base).collect()
    assert {r["doc_id"] for r in tokens} == left["source mix"].keys()
    assert all(r["n_tokens"] == len(r["ids"]) > 0 for r in tokens)


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path / "none", [], [])).count() == 0
