"""Finding benchmark items in documents, also where numbers, names or units were changed.

Texts become templates: every number, name and unit turns into a typed slot and
everything else into lower-case words.  Windows of the templates are joined by
hash, and each document is then laid over the items it may hold: most of the
item's template must agree, and the slots must be filled consistently - one
value of the item always stands for one value in the document.

Where a sentence starts, a capital letter does not tell names from other words.
Each text therefore has two templates, one that takes such words as they are and
one that takes every capitalised word for a name, and neighbouring ones for a
single name, as another name may have more or fewer words.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.storage import by_key, document_key, read_corpus, stored
from campusflow.operators.sizing import broadcast_if_small

WINDOW = 8

# A window needs so many ordinary words if the item has such windows, and so much of an item's template must agree.
MIN_LITERALS = 5
MIN_SHARE = 0.5

# With every name open, fewer ordinary words than this would fit unrelated sentences.
MIN_RENAMED_LITERALS = 3

# Item windows (five numbers each) that may be broadcast.  For more, words of documents are first sifted by this many bits.
BROADCAST_WINDOWS = 200_000
SIEVE_BITS = 1 << 26

# Marks before the value of a slot; characters for private use do not occur in words.
NAME, NUMBER, UNIT = "\ue000", "\ue001", "\ue002"

# Ends each word of a name that may have several.
JOINT = "\ue003"

UNITS = (
    "mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "s", "min", "h", "hours", "minutes", "seconds", "days",
    "weeks", "years", "miles", "feet", "inches", "pounds", "ounces", "dollars", "euros", "cents", "percent",
)

_SIGNS = "%$€£°"


_WORD = rf"\p{{L}}\p{{M}}\p{{N}}{_SIGNS}{NAME}-{JOINT}"


def _measured(named: Column) -> Column:
    """``named`` in lower case, with marks before numbers and units."""
    joined = F.regexp_replace(named, r"(\p{Nd})[.,:](?=\p{Nd})", "$1")
    numbered = F.regexp_replace(joined, r"\p{Nd}+", f" {NUMBER}$0 ")
    units = rf"({NUMBER}\p{{Nd}}+) +{NAME}?({'|'.join(UNITS)})(?!\p{{L}})"
    measured = F.regexp_replace(F.regexp_replace(numbered, units, f"$1 {UNIT}$2"), f"[{_SIGNS}]", f" {UNIT}$0 ")
    return F.lower(F.when(named.rlike(rf"[\p{{Nd}}{_SIGNS}]"), measured).otherwise(named))


def _every_name(text: Column) -> Column:
    """``text`` with a mark before every run of capitalised words."""
    words = F.regexp_replace(text, r"\p{Lu}(?<![\p{L}\p{M}]\p{Lu})[\p{L}\p{M}]*", f"{NAME}$0{JOINT}")
    return F.regexp_replace(words, rf"{JOINT}[\s'’-]{NAME}", JOINT)


def _split(marked: Column) -> Column:
    return F.array_remove(F.split(marked, f"[^{_WORD}]+"), "")


def template(text: Column, every_name: bool = False) -> Column:
    """Words of ``text`` in lower case; a slot is its mark followed by its value.

    A capitalised word within a sentence counts as a name; with ``every_name``,
    so does one at the start of a sentence, and neighbouring ones are one name.
    """
    within = F.regexp_replace(text, r"\p{Lu}(?<=[\p{Ll},;]\s\p{Lu})\p{Ll}+", f"{NAME}$0")
    return _split(_measured(_every_name(text) if every_name else within))


def _templates(texts: DataFrame, key: str) -> DataFrame:
    """``key``, ``every_name`` and ``words``: both templates of every text."""
    both = [F.struct(F.lit(every).alias("every_name"), template(F.col("text"), every).alias("words")) for every in (False, True)]
    return texts.select(key, F.inline(F.array(*both)))


def _forms(texts: DataFrame, key: str) -> DataFrame:
    """The templates as they are compared, one row of ``forms`` for each way.

    Names and numbers are open with ``every_name``; without it only numbers and
    units are, and a second row has the actual words and numbers.
    """
    # One projection per step, so that no step's expression is evaluated again inside the next.
    both = [
        F.struct(F.lit(every).alias("every_name"), _measured(named).alias("marked"))
        for every, named in ((False, F.col("text")), (True, _every_name(F.col("text"))))
    ]
    marked = texts.where("text IS NOT NULL").select(key, F.inline(F.array(*both)))
    opened = F.regexp_replace("marked", f"([{NAME}-{UNIT}])[{_WORD}]+", "$1")
    exact = F.regexp_replace("marked", f"[{NUMBER}{UNIT}]", "")
    numbers = ~F.col("every_name") & (F.col("marked").contains(NUMBER) | F.col("marked").contains(UNIT))
    ways = F.when(numbers, F.array(opened, exact)).otherwise(F.array(opened))
    lines = marked.select(key, "every_name", F.explode(ways).alias("line"))
    return lines.select(key, "every_name", F.explode(F.array(_split(F.col("line")))).alias("forms"))


def _is_slot(word: Column) -> Column:
    return F.substring(word, 1, 1).isin(NAME, NUMBER, UNIT)


def _hash(length: int) -> Column:
    """Hash of the ``length`` words of ``forms`` from place ``at``, or of those that are left."""
    return F.xxhash64(*[F.get("forms", F.col("at") + i) for i in range(length)])


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """Windows by which items are found: ``hash``, their ``length`` and where they ``start``.

    An item shorter than a window is one window.  An item whose windows all have
    few ordinary words is found by those that have most.
    """
    length = F.least(F.lit(WINDOW), F.size("forms"))
    placed = _forms(benchmark, "item_id").select("*", length.alias("length"), F.posexplode("forms").alias("at", "word"))
    literals = F.size(F.filter(F.slice("forms", F.col("at") + 1, F.col("length")), lambda w: ~_is_slot(w)))
    whole = placed.where(F.col("at") + F.col("length") <= F.size("forms")).withColumn("literals", literals)
    most = F.max("literals").over(Window.partitionBy("item_id", "every_name", "forms"))
    least = F.when(F.col("every_name"), MIN_RENAMED_LITERALS).otherwise(1)
    chosen = whole.withColumn("most", most).where(
        (F.col("literals") >= F.least(F.lit(MIN_LITERALS), "most")) & (F.col("literals") >= least)
    )
    return chosen.select("item_id", "every_name", _hash(WINDOW).alias("hash"), "length", F.col("at").alias("start"))


def _place(value: Column) -> Column:
    """Where a hash stands in a table of ``SIEVE_BITS`` bits, in words of 64."""
    return F.shiftrightunsigned(value.bitwiseAND(SIEVE_BITS - 1), 6)


def _sifted(probed: DataFrame, known: DataFrame) -> DataFrame:
    """``probed`` without most of the rows whose ``hash`` is not in ``known``.

    The hashes are kept as single bits, so what is broadcast has at most
    ``SIEVE_BITS / 64`` rows of two numbers, however many items there are.
    """
    bit = F.expr("shiftleft(1L, cast(hash & 63 AS INT))")
    bits = stored(known.groupBy(_place(F.col("hash")).alias("place")).agg(F.bit_or(bit).alias("bits")), "window-bits")
    met = probed.withColumn("place", _place(F.col("hash"))).join(F.broadcast(bits), "place")
    return met.where(F.col("bits").bitwiseAND(bit) != 0).drop("place", "bits")


def _candidates(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents and items with a window in common, and how far the item is ``shift``-ed in the document's template."""
    known = stored(_item_windows(benchmark).distinct(), "item-windows")
    lengths = {WINDOW} | {r.length for r in known.select("length").distinct().collect()}
    placed = _forms(docs, "doc_id").select(
        "doc_id", "every_name", "forms", F.posexplode("forms").alias("at", "word")
    )
    hashes = [_hash(n) for n in sorted(lengths)]
    found = hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))
    probed = placed.select("doc_id", "every_name", "at", found.alias("hash"))
    if known.count() > BROADCAST_WINDOWS:
        probed = _sifted(probed, known)  # before the shuffle that the join then needs
    met = probed.join(broadcast_if_small(known, BROADCAST_WINDOWS), ["hash", "every_name"])
    return met.select("doc_id", "item_id", "every_name", (F.col("at") - F.col("start")).alias("shift")).distinct()


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that occur in documents, one row per document and item.

    ``n_words`` of the item's template agree, which are ``share`` of it;
    ``reworded`` tells that a slot is filled with another value than in the item.
    Exact copies are found at any length; with other names, an item needs three
    ordinary words.  Missing and empty texts hold no item, rows without an id are
    not reported, and repeated rows give one.
    """
    benchmark = benchmark.where("item_id IS NOT NULL")
    items = stored(_templates(benchmark, "item_id").distinct(), "items")
    texts = docs.select("doc_id", "text")
    found = stored(_candidates(texts, benchmark), "benchmark-candidates")
    suspects = texts.join(broadcast_if_small(found.select("doc_id").distinct()), "doc_id", "left_semi")
    laid = (
        _templates(suspects, "doc_id")
        .withColumnRenamed("words", "own")
        .join(found, ["doc_id", "every_name"])
        .join(broadcast_if_small(items), ["item_id", "every_name"])
    )

    def form(word: Column) -> Column:
        return F.when(_is_slot(word), F.substring(word, 1, 1)).otherwise(word)

    def value(word: Column) -> Column:
        return F.translate(word, NAME + NUMBER + UNIT, "")

    places = F.sequence(F.lit(0), F.size("words") - 1)
    pairs = F.transform(
        places,
        lambda i: F.struct(
            F.get("words", i).alias("item"),
            F.get("own", i + F.col("shift")).alias("doc"),
            # Capitalised words around the item may have joined a name at its edge.
            (F.col("every_name") & ((i == 0) | (i == F.size("words") - 1))).alias("edge"),
        ),
    )
    agreeing = F.filter(pairs, lambda p: (form(p.item) == form(p.doc)) | (value(p.item) == value(p.doc)))
    compared = laid.select("doc_id", "item_id", F.size("words").alias("size"), agreeing.alias("agreeing"))
    filled = F.transform(
        F.filter("agreeing", lambda p: _is_slot(p.item)),
        lambda p: F.struct(value(p.item).alias("item"), value(p.doc).alias("doc"), p.edge.alias("edge")),
    )
    judged = compared.select("doc_id", "item_id", "size", F.size("agreeing").alias("n_words"), filled.alias("slots"))
    inner = F.array_distinct(F.filter("slots", lambda p: ~p.edge))
    judged = judged.where(
        (F.col("n_words") >= MIN_SHARE * F.col("size"))
        & (F.size(inner) == F.size(F.array_distinct(F.transform(inner, lambda p: p.item))))
    )
    changed = F.exists("slots", lambda p: p.item != p.doc)
    best = F.max(F.struct((F.col("n_words") / F.col("size")).alias("share"), "n_words", (~changed).alias("same"))).alias("best")
    return judged.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.n_words", "best.share", (~F.col("best.same")).alias("reworded")
    )


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, also those without an id or with another text's."""
    keyed = docs.select(document_key().alias("doc_id"), "text")
    holding = stored(leaks(keyed, benchmark).select("doc_id").distinct(), "documents-with-items")
    return by_key(docs, holding, "left_anti")


def run_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return leaks(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
