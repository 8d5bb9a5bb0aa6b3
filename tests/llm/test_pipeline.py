import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path, small_dir):
    """Invented texts: four copies of one document, one near copy, a shared line, and others of their own."""
    pick = random.Random(1)

    def text(n):
        return " ".join(f"w{pick.randint(0, 10**6)}" for _ in range(n))

    shared, base = text(60), text(7)
    texts = [f"{text(30)}\n{shared}", f"{text(40)}\n{shared}", *[base] * 4, text(200), None, "", text(9000)]
    rows = [(i, t, "en", f"src{i % 3}", None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{small_dir}/labels.parquet").where("false").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "packing":
            assert docs.columns == corpus_pipeline.COLUMNS
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    everything = set(range(len(texts)))
    assert kept["toxicity"] == kept["line dedup"] == everything
    assert kept["near duplicates"] == kept["source mix"] == kept["packing"] == everything - {3, 4, 5}
    assert shared in spark.read.parquet(f"{tmp_path}/line dedup").where("doc_id = 0").first().text
    assert shared not in spark.read.parquet(f"{tmp_path}/line dedup").where("doc_id = 1").first().text


def test_rows_without_id_and_repeated_rows_pass(spark, small_dir):
    rows = [(None, "a text without id", None, None, None), (1, "twice", None, "s", 5), (1, "twice", None, "s", 5), (2, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
        assert docs.count() >= 4 if name == "packing" else docs.count() == 4, name


def test_run(spark, small_dir):
    assert corpus_pipeline.run(spark, small_dir).where("length > 0").count() > 0
