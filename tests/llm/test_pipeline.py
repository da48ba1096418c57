import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    """Made-up documents: clean prose, copies of it, and one that repeats a benchmark item."""
    sentence = lambda i: " ".join(f"{w}{(i * k) % 97}" for k, w in enumerate("river house bread rain spring stone people field".split() * 6, 1))
    item = "which of these planets has the largest number of known moons today"
    rows = [(i, sentence(i), "en", f"src{i % 3}", 1) for i in range(60)] + [(100, sentence(5), "en", None, 1), (101, sentence(1) + " " + item, None, "src1", 1)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in result.collect()) == list(range(60))
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "mix_part", "mix_row", "shard"]
