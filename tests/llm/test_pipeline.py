"""The whole pipeline over a small corpus with one case for each stage. All texts are made up for the test."""

import random

import corpus_pipeline


def test_each_stage_takes_out_its_own_cases(spark, tmp_path):
    rnd = random.Random(12)
    known = ["".join(rnd.choices("abcdefghijklmnopqrst", k=rnd.randint(3, 8))) for _ in range(900)]
    words = lambda n: rnd.choices(known, k=n)
    clean = {k: words(80) for k in range(200)}
    docs = {k: " ".join(text) for k, text in clean.items()}
    # Rude texts hold a few words of their own kind.
    rude = {k: " ".join(words(20) + ["zzgrob", "zzgrobber", "zzvile"] + words(20)) for k in range(200, 300)}
    item = words(40)
    near = clean[7][:79] + ["changed"]
    docs |= rude | {300: docs[5], 301: " ".join(near), 302: " ".join(words(30) + item + words(30)), 303: None, 304: ""}
    rows = [(k, text, None if k % 9 else "en", "made-up", len(text or "")) for k, text in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k in rude)) for k in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert len(kept) == len(set(kept)) and not set(kept) & {*rude, 302}
    for copies in ({5, 300}, {7, 301}, {303, 304}):
        assert len(copies & set(kept)) == 1
    assert set(range(200)) - {5, 7} <= set(kept)
