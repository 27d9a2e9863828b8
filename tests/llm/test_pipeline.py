"""The whole pipeline on a small table with odd rows."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp long"


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_each_stage_on_its_input(spark):
    long = " ".join(f"word{i} is here" for i in range(400))
    rows = [(1, "a b c", "en", "s", 5, 1), (2, "a bc", "en", None, 4, 1), (3, None, None, None, None, None),
            (4, "123", "en", "s", 3, 1), (5, long, "en", "t", 1, 1), (6, long + " end", None, "t", 1, 1), (1, "a b c", "en", "s", 5, 1),
            (None, "no identifier", "en", "t", 1, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = stage("language identification")(spark, docs, "")
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 1, 2, 5, 6]
    kept = stage("exact deduplication")(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 6]
    kept = stage("near-duplicate removal")(spark, docs.filter("doc_id > 3 or doc_id is null"), "")
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 4, 5]
    mixed = stage("source mixing")(spark, docs, "")
    assert mixed.columns == docs.columns and 3 not in {r.doc_id for r in mixed.collect()}


def test_other_columns_survive_whatever_their_names(spark):
    names = ["score", "lang_pred", "_text", "moment", "size", "target", "kept", "digest", "others", "loses"]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{n}` string" for n in names)
    rows = [(i, f"some text of number {i} " * 3, "en", "s", *(f"{n}{i}" for n in names)) for i in range(4)]
    docs = spark.createDataFrame(rows, schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns, name
        assert set(map(tuple, kept.collect())) <= set(rows) and kept.count(), name


def test_texts_stay_when_no_language_is_known(spark):
    rows = [(1, "some text", None, "s", 9, 1), (2, "12 a", None, "s", 4, 1), (3, "123", None, "s", 3, 1), (4, None, None, "s", 0, 1)]
    kept = stage("language identification")(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_run_packs_documents(spark, tmp_path):
    rows = [(i, f"text number {i} of all", "en", f"s{i % 3}", 1, 1) for i in range(60)] + [(70, None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and 70 not in {r.doc_id for r in packed}


def test_run_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
