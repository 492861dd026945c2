from pyspark.sql import functions as F

from campusflow.llm import contamination
from campusflow.llm.contamination import NAME, NUMBER, UNIT, decontaminated, leaks, template

DOCS = "doc_id long, text string, item_id string, words string"
ITEMS = "item_id long, text string, doc_id string"

QUESTION = (
    "Yesterday morning Alice bought 12 apples and gave 5 of them to Tom, while Alice kept 12 kg of pears; "
    "how many apples does Alice have left after lunch?"
)
CHANGED = (
    "Yesterday morning Maria bought 1,250 apples and gave 7 of them to Ben, while Maria kept 1,250 cm of pears; "
    "how many apples does Maria have left after lunch?"
)
# Maria's apples are counted differently the second time.
INCONSISTENT = CHANGED.replace("kept 1,250", "kept 90")
OTHER = "the old bridge over the river was closed for repairs during most of the following winter and spring season"


def test_template(spark):
    row = spark.createDataFrame([("Then Bob paid $3.50 for 2 km, É...",)], "text string").select(template(F.col("text"))).first()
    assert row[0] == ["then", NAME + "bob", "paid", UNIT + "$", NUMBER + "350", "for", NUMBER + "2", UNIT + "km", "é"]


def test_finds_changed_questions_and_leaves_others(spark):
    filler = " ".join(f"filler{'abcdefgh'[i % 8]}{'xyz'[i % 3]}" for i in range(97))
    rows = [
        (1, f"{filler}. {QUESTION} {filler}"), (2, f"{filler}.\n{CHANGED}"), (3, INCONSISTENT), (4, filler), (5, None),
        (6, ""), (7, f"({OTHER.upper()})"), (8, " ".join(OTHER.split()[:6])), (None, QUESTION), (1, f"{filler}. {QUESTION} {filler}"),
    ]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in rows], DOCS)
    items = spark.createDataFrame([(10, QUESTION, "x"), (10, QUESTION, "x"), (11, OTHER, "x"), (12, None, None), (13, "", "")], ITEMS)
    found = {(r.doc_id, r.item_id): (r.share, r.reworded) for r in leaks(docs, items).collect()}
    assert found == {(1, 10): (1.0, False), (2, 10): (1.0, True), (7, 11): (1.0, False)}
    left = decontaminated(docs, items)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {3, 4, 5, 6, 8}


def test_of_texts_that_share_an_id_only_those_with_items_go(spark):
    docs = spark.createDataFrame([(1, QUESTION, "", ""), (1, "clean", "", ""), (None, QUESTION, "", ""), (None, None, "", "")], DOCS)
    left = decontaminated(docs, spark.createDataFrame([(10, QUESTION, "x")], ITEMS))
    assert {(r.doc_id, r.text) for r in left.collect()} == {(1, "clean"), (None, None)}


def test_many_items_give_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"word {t} word", "", "") for i, t in enumerate((QUESTION, CHANGED, OTHER, "clean"))], DOCS)
    items = spark.createDataFrame([(10, QUESTION, "x"), (11, OTHER, "x")], ITEMS)
    few = sorted(map(tuple, leaks(docs, items).collect()))
    monkeypatch.setattr(contamination, "BROADCAST_WINDOWS", 3)
    monkeypatch.setattr(contamination, "SIEVE_BITS", 256)
    assert sorted(map(tuple, leaks(docs, items).collect())) == few and len(few) == 3


def test_every_position_is_found(spark):
    docs = spark.createDataFrame([(i, "word " * i + " ".join(OTHER.split()[:11]), "", "") for i in range(9)], DOCS)
    items = spark.createDataFrame([(1, " ".join(OTHER.split()[:11]), "")], ITEMS)
    assert {r.doc_id for r in leaks(docs, items).collect()} == set(range(9))


def _positions(spark, item, copy):
    """At how many of 8 positions ``copy`` is recognised as ``item``."""
    docs = spark.createDataFrame([(i, "word " * i + copy + " and so on it goes", "", "") for i in range(8)], DOCS)
    return leaks(docs, spark.createDataFrame([(1, item, "")], ITEMS)).count()


def test_names_at_the_start_of_sentences(spark):
    item = "Tom has 5 red apples. Ann has 3 green pears. Tom eats 2 apples. Ann buys 4 pears. Who has more fruit?"
    assert _positions(spark, item, item.replace("Tom", "Ben").replace("Ann", "Eve")) == 8


def test_names_of_another_length(spark):
    item = (
        "The train from Boston to Denver leaves at noon and reaches Boston again in the evening, "
        "so how long does a rider from Denver wait there?"
    )
    assert _positions(spark, item, item.replace("Boston", "New York").replace("Denver", "Salt Lake City")) == 8
    assert _positions(spark, item, "Problem " + item.replace("Boston", "Stratford-Upon-Avon")) == 8


def test_items_mostly_of_numbers(spark):
    item = "Compute 12 + 35 - 48 + 19 - 27 + 64 - 5 + 3."
    assert _positions(spark, item, item) == 8
    assert _positions(spark, item, "12 + 35 - 48 + 20 - 27 + 64 - 5 + 3.") == 0


def test_short_items(spark):
    for item in ("What is the sum of 12, 35, 48, 19, 27 and 64?", "Which river flows through the old town of Bern?", "Is seven a prime?"):
        assert _positions(spark, item, item) == 8
    assert _positions(spark, "What is 5 + 3?", "What is 7 + 9?") == 8
    assert _positions(spark, "Is seven a prime?", "Is seven a number?") == 0


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert leaks(docs, items).collect() == []
    assert leaks(spark.createDataFrame([(1, OTHER, "", "")], DOCS), items).collect() == []
