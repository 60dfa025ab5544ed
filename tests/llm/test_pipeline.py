"""The stages of the corpus pipeline on small tables with null, empty and repeated texts."""

import os

import corpus_pipeline as pipeline


def test_stages_after_the_filter(documents, spark, scratch_dir):
    # The address is made up for the test.
    item = "A question that only the benchmark asks, with an answer that nobody else gives"
    texts = [None, "", "the same words in both of these texts", "the same words in both of these texts", f"Look: {item.upper()}.", "write to a.b@mail.example.com today"]
    folder = os.path.join(scratch_dir, f"tables-{os.urandom(4).hex()}")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, columns = documents(texts), documents(texts).columns
    for stage, left in ((pipeline.drop_near_duplicates, [0, 1, 2, 4, 5]), (pipeline.drop_benchmark_leaks, [0, 1, 2, 5]), (pipeline.mask_private_data, [0, 1, 2, 5])):
        docs = stage(spark, docs, folder)
        assert docs.columns == columns and sorted(r.doc_id for r in docs.collect()) == left
    assert {r.doc_id: r.text for r in docs.collect()} == {0: None, 1: "", 2: texts[2], 5: "write to [EMAIL] today"}
    packed = {r.doc_id: r.length for r in pipeline.pack_sequences(spark, docs, folder).collect()}
    assert packed.keys() == {0, 1, 2, 5} and packed[0] == packed[1] == 1


def test_the_filter_keeps_good_texts_only(documents, spark, scratch_dir):
    good, junk = [f"a quiet text about the town and its river, part {i}" for i in range(60)], [f"### {i} $$$ %%% {i} ### &&&" for i in range(20)]
    folder = os.path.join(scratch_dir, f"tables-{os.urandom(4).hex()}")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(0, 80, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    kept = {r.doc_id for r in pipeline.select_quality(spark, documents([*good, *junk, None, ""]), folder).collect()}
    assert len(kept & set(range(60))) >= 57 and not kept & set(range(60, 82))
