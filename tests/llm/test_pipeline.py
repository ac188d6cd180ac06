import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.corpus.stored(stage(spark, docs, odd), "stage")
        assert docs.columns == columns
        now = docs.count()
        assert left >= now > 0.6 * left, name
        left = now
    packed = corpus_pipeline.packed_sequences(spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == left


def test_cut_texts_keep_their_own_characters(spark):
    """Made-up texts: a passage that repeats, beside characters that a cut must not touch."""
    passage = "".join(f"größe{i} " for i in range(40))
    rows = [(1, passage), (2, f"caf\ufffd \x01a\x01b é{passage}é menu \ufffd"), (3, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.fresh_passages(spark, docs, "").collect()}
    assert got == {1: passage, 2: "caf\ufffd \x01a\x01b éé menu \ufffd", 3: None, 4: ""}


def test_repeated_rows_are_kept_once_and_empty_tables_stay_empty(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    one = docs.where("text <> ''").limit(1)
    assert corpus_pipeline.distinct_documents(spark, one.unionAll(one), odd).count() == 1
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd).count() == 0
