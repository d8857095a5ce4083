"""The stages of the corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import corpus_pipeline
from fieldlab.llm.bpe import encoder, read_ranks


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, documents, tmp_path):
    words = "river stone window garden letter morning table paper silver winter".split()
    good = [". ".join(" ".join([words[(i + j * k) % 10] + str(i * j) for j in range(9)]) for k in range(1, 8)) + "." for i in range(30)]
    # Made-up personal data, a near copy and page furniture.
    texts = good + [good[0] + " End.", good[1] + "\nHome | News | Sport | About", good[2] + " Mail jo.b@mail8.example.com now.", None, "", "x " * 3000]
    docs = documents(texts)
    docs = docs.unionByName(docs.where("doc_id = 3"))
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).persist()
        seen[name] = docs.collect()
        if name != "packing":
            assert docs.columns == corpus_pipeline.COLUMNS
    assert "Home |" not in "".join(r.text for r in seen["quality rules"])
    left = [r.doc_id for r in seen["near copies"]]
    assert sorted(left) == list(range(30))
    assert all("@" not in r.text for r in seen["personal data"])
    ids = {r.doc_id: r.text for r in seen["personal data"]}
    pieces = sorted((r.doc_id, r.start, bytes(r.ids)) for r in seen["packing"])
    own = encoder(read_ranks())
    for doc, text in ids.items():
        assert b"".join(p[2] for p in pieces if p[0] == doc) == own.encode([text])[0] + b"\1\0\0\0"


def test_personal_data_is_found_and_masked_in_one_python_process(spark, documents):
    # Made-up personal data.
    docs = corpus_pipeline.mask_personal_data(spark, documents(["Mail jo.b@mail8.example.com now.", None, ""]), "")
    assert docs._jdf.queryExecution().executedPlan().toString().count("EvalPython") == 1
    assert [(r.text, r.n_chars) for r in docs.orderBy("doc_id").collect()] == [("Mail [email] now.", 17), (None, None), ("", 0)]
