import random

import corpus_pipeline
from quadrant.runtime import scratch_path

WORDS = {"en": "the house was old and its garden had not been cut for years while nobody came",
         "de": "das haus war alt und der garten wurde seit jahren nicht geschnitten weil niemand kam"}


def made_up_corpus(spark):
    """Made-up documents: two languages, copies, a text without letters, one with a
    passage of a benchmark, and some without an id."""
    rng = random.Random(2)
    text = lambda lang: " ".join(rng.choices(WORDS[lang].split(), k=60))
    rows = [(i, text(lang), lang, "web") for i, lang in enumerate(["en", "de"] * 15)]
    item = text("en")
    rows += [(50, rows[0][1], "en", "web"), (51, "123 456 789", None, "web"), (52, f"{text('en')} {item}", "en", "web"),
             (None, text("en"), "en", "web"), (None, text("de"), "de", "web")]
    docs = spark.createDataFrame([(*r, len(r[1])) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    folder = scratch_path(spark, "made-up")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_drops_what_it_is_for(spark):
    folder, docs = made_up_corpus(spark)
    ids = lambda df: sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)
    gone = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = scratch_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        left = spark.read.parquet(path)
        assert left.columns == docs.columns
        gone.append((name, sorted(set(ids(docs)) - set(ids(left)))))
        docs = left
    assert gone == [("language", [51]), ("near duplicates", [50]), ("repeated passages", []), ("benchmark passages", [52])]
    assert ids(docs).count(None) == 2
    assert ids(corpus_pipeline.STAGES[-1][1](spark, docs, folder)) == ids(docs)


def test_no_documents_give_no_batches(spark):
    folder, docs = made_up_corpus(spark)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), folder).count() == 0
