import os
import random
import tempfile

from campusflow.llm.storage import read_corpus
from corpus_pipeline import STAGES, run


def test_stages_keep_clean_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_corpus(spark, root, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns, name
    assert 0.5 * before < docs.count() <= before
    result = run(spark, root)
    assert result.where("NOT exact").isEmpty() and result.count() > 0.5 * before


def test_stages_act_on_planted_rows(spark):
    """A near copy, a copied benchmark item and an address, all made up for this test, among documents of their own."""
    rng = random.Random(5)
    words = [f"{a}{b}{c}" for a in ("ba", "ke", "lo", "mi", "su") for b in ("ra", "te", "no", "vi") for c in ("n", "l", "s", "x")]
    item = "a tram leaves the depot with 14 riders and takes on 9 more at each of 3 stops so how many riders are on it then"
    plain = {i: " ".join(rng.choices(words, k=300)) for i in range(1, 9)}
    texts = plain | {
        20: plain[1] + " end",
        21: f"{plain[2][:900]} {item} {plain[3][:900]}",
        22: f"{' '.join(rng.choices(words, k=200))} write to mira.sol@example.org today",
    }
    root = tempfile.mkdtemp(prefix="campusflow-planted-")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    schema = "doc_id long, lang string, source string, text string, n_chars long"
    docs = spark.createDataFrame([(i, "en", "s", t, len(t)) for i, t in texts.items()], schema)
    stages, left = dict(STAGES), set(texts)
    for name, gone in (("near duplicates", 20), ("benchmark items", 21)):
        docs = stages[name](spark, docs, root)
        left -= {gone}
        assert {r.doc_id for r in docs.select("doc_id").collect()} == left, name
    docs = stages["personal data"](spark, docs, root)
    masked = {r.doc_id: r.text for r in docs.collect()}
    assert "example.org" not in masked[22] and masked[22].endswith(" today")
    assert {i: masked[i] for i in plain} == plain
    encoded = stages["encoding"](spark, docs, root).collect()
    assert {r.doc_id for r in encoded} == left and all(r.exact and r.n_tokens > 0 for r in encoded)


def test_stages_take_odd_rows_and_empty_tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for docs in (read_corpus(spark, root, "documents"), read_corpus(spark, root, "documents").limit(0)):
        for _, stage in STAGES:
            docs = stage(spark, docs, root)
        assert docs.columns == ["doc_id", "lang", "source", "n_tokens", "ids", "exact"]
        assert docs.where("NOT exact").isEmpty()
