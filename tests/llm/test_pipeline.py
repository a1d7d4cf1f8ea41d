import random

import corpus_pipeline

WORDS = {
    "en": [f"{a}{b}" for a in ("the", "with", "whi", "sho", "wor") for b in ("ing", "th", "ly", "ght", "ould")],
    "de": [f"{a}{b}" for a in ("über", "schw", "zei", "ein", "gro") for b in ("ung", "heit", "lich", "ßen", "ern")],
}


def test_each_stage_drops_its_documents_and_no_other(spark, scratch):
    rng = random.Random(5)

    def text(language, n=120):
        return " ".join(rng.choices(WORDS[language], k=n))

    clean = [(k, text(x), x, f"{x}.example", 0) for k, x in enumerate(["en", "de"] * 20)]
    item = text("en", 30)
    near = clean[2][1].split()
    near[60] = "changed"
    dropped = [
        (100, None, "en", None, 0),
        (101, "123 456 !", "en", "en.example", 0),
        (102, clean[0][1].replace(" ", "\n"), "en", "en.example", 0),
        (103, " ".join(near), "en", "en.example", 0),
        (104, f"{text('en')} {item} {text('en')}", "en", "en.example", 0),
    ]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(clean + dropped, columns).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r["doc_id"] for r in packed if r["piece"] == 0) == [r[0] for r in clean]
