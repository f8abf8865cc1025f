import random

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark):
    rng = random.Random(5)
    # Invented words of two languages.
    words = {"xa": "wallo brint hemmer sulk dravin morten kessel".split(), "xb": "iouta eolie uamie oelia aieuta ioluma".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=rng.randint(30, 90))), lang, rng.choice(["a", "b", None]), i)
            for i, lang in enumerate(["xa", "xb"] * 30)]
    rows += [(100, rows[0][1], "xa", "a", 1), (101, None, "xa", "a", None), (102, "12 34", None, "b", 0), (None, rows[1][1], None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        last, docs = docs, stage(spark, docs, "")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "packing":
            assert docs.columns == last.columns
    assert kept["language"] == {r[0] for r in rows} - {101, 102}
    assert kept["lines"] == kept["language"]
    assert {r.doc_id for r in docs.collect()} == kept["mixing"] and kept["mixing"]
    assert docs.columns[-2:] == ["sequence_id", "offset"]
