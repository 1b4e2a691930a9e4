"""Benchmark passages in training texts, found through a positional inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.common import ascii_lower, stored

# A word is a run of ASCII letters, digits and characters outside ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHIFT = 2  # words that may be inserted or missing between the parts of a near match


def words(text: Column) -> Column:
    """The words of a text in order, A-Z lower-cased; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def training_postings(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Write the positions of ``terms`` (term, text) in ``texts`` (doc, id, words).

    Columns: ``doc``, ``pos``, ``term``.  The end of each document is posted
    under the empty text, with the id; its position is the document's number of
    words.
    """
    spread = texts.select("doc", "id", F.posexplode(F.array_append("words", "")).alias("pos", "text"))
    found = spread.join(terms, "text").select("doc", "pos", "term", F.when(F.col("text") == "", F.col("id")).alias("id"))
    return stored(found, "postings")


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    near_words: int = 8,
) -> DataFrame:
    """Exact phrase and proximity matches of benchmark items in ``docs``.

    A window is ``window`` consecutive words of an item; a shorter item that has
    words is one window.  Returns one row per row of ``docs``: ``id_col``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items``
    (sorted ids, as strings, of the items with occurring windows) and
    ``near_items`` (ids of items of which at least ``near_words`` words of some
    window stand at most :data:`SHIFT` words from their places).

    Null and empty texts have no words and match nothing.  Items with equal
    words are searched once and all reported; a null item id is left out of the
    lists, though its words count as hit.  Repeated documents are matched each.
    An empty benchmark gives zero counts.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), words(F.col(item_text_col)).alias("words"))
    items = items.filter(F.size("words") > 0).groupBy("words").agg(F.collect_set("id").alias("ids"))
    items = stored(items.withColumn("item", F.monotonically_increasing_id()), "benchmark-items")
    item_words = items.select("item", F.size("words").alias("n"), F.posexplode("words").alias("at", "text"))
    spark = docs.sparkSession
    end = spark.range(1).select(F.lit("").alias("text"))
    terms = item_words.select("text").distinct().union(end)
    terms = stored(terms.withColumn("term", F.monotonically_increasing_id()), "benchmark-terms")
    texts = docs.select(
        F.monotonically_increasing_id().alias("doc"), F.col(id_col).alias("id"), words(F.col(text_col)).alias("words")
    )
    texts = stored(texts, "training-words")
    postings = training_postings(texts, terms)

    # The rarest terms of every window of every item: so many that one of them is
    # left in any near match, whichever words it lacks.
    rarest = max(window - near_words, 0) + 1
    seen = postings.groupBy("term").count()
    item_words = item_words.join(terms, "text").select("item", "n", "at", "term")
    item_words = stored(item_words.join(seen, "term", "left").fillna(0, ["count"]), "benchmark-words")
    places = item_words.groupBy("item", "n").agg(
        F.sort_array(F.collect_list(F.struct("at", "count", "term"))).alias("places")
    )
    windows = places.select(
        "item", "n", "places", F.explode(F.sequence(F.lit(1), F.greatest(F.col("n") - window + 1, F.lit(1)))).alias("start")
    )
    by_rarity = F.transform(
        F.slice("places", F.col("start"), window),
        lambda p: F.struct(p["count"].alias("count"), p["at"].alias("at"), p["term"].alias("term")),
    )
    anchors = (
        windows.select("item", "n", F.explode(F.slice(F.array_sort(by_rarity), 1, rarest)).alias("p"))
        .select("item", "n", F.col("p.at").alias("at"), F.col("p.term").alias("term"))
        .distinct()
    )

    # An alignment is a document, an item and the offset between their positions.  A
    # rare term gives one wherever it occurs.  Most are dropped at once, as too few of
    # the item's words around the term occur around it in the document, or not near
    # their places.  Words are told apart by hash here: a clash lets an alignment
    # pass, and is found out below.
    length = F.least(F.lit(window), F.col("n"))
    ahead = F.least(F.col("at"), F.lit(window - 1))
    places = F.transform(F.slice("words", F.col("at") - ahead + 1, ahead + window), lambda w: F.hash(w))
    anchors = anchors.join(items.select("item", "words"), "item").select(
        F.monotonically_increasing_id().alias("anchor"), "item", "at", "term", ahead.alias("ahead"), places.alias("places"),
        length.alias("length"), F.least(F.lit(near_words), length).alias("least"),
    )
    anchors = stored(anchors, "benchmark-anchors")
    reach = window - 1 + SHIFT
    before = F.least(F.col("pos"), F.lit(reach))
    around = F.slice("hashes", F.col("pos") - before + 1, before + reach + 1)

    def near_place(word: Column, at: Column) -> Column:
        expected = at - F.col("ahead") + F.col("before")
        start = F.greatest(expected - SHIFT, F.lit(0))
        return F.array_contains(F.slice("around", start + 1, F.greatest(expected + SHIFT + 1 - start, F.lit(0))), word)

    def near_window(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(found) - F.col("length"), F.lit(0)) + 1)
        return F.exists(starts, lambda s: F.size(F.filter(F.slice(found, s, F.col("length")), lambda f: f)) >= F.col("least"))

    repeats = F.size("places") - F.size(F.array_distinct("places"))
    aligned = (
        postings.select("doc", "pos", "term").join(anchors.select("term", "anchor"), "term").select("doc", "pos", "anchor")
        .join(texts.select("doc", F.transform("words", lambda w: F.hash(w)).alias("hashes")), "doc")
        .select("doc", "pos", "anchor", before.alias("before"), around.alias("around"))
        .join(anchors.drop("term"), "anchor")
        .filter(
            (F.size(F.array_intersect("around", "places")) >= F.col("least") - repeats)
            & F.exists(F.array(F.transform("places", near_place)), near_window)
        )
        .select("doc", "item", (F.col("pos") - F.col("at")).alias("offset"))
        .distinct()
    )
    aligned = stored(aligned, "alignments")
    shifts = F.explode(F.sequence(F.lit(-SHIFT), F.lit(SHIFT)))
    expected = aligned.join(item_words, "item").select("doc", "item", "offset", "n", "at", "term", shifts.alias("shift"))
    expected = expected.withColumn("pos", F.col("offset") + F.col("at") + F.col("shift"))
    touched = postings.select("doc", "pos", "term").join(aligned.select("doc").distinct(), "doc", "left_semi")
    matched = expected.join(touched, ["doc", "pos", "term"])

    # A window occurs where all its places match; its length is that of a short item.
    # For a near match, a word of the text stands for one place only.
    line = Window.partitionBy("doc", "item", "offset").orderBy("at")
    ahead = line.rangeBetween(0, window - 1)
    in_place = F.col("shift") == 0
    near = F.least(F.size(F.collect_set("at").over(ahead)), F.size(F.collect_set("pos").over(ahead)))
    hits = (
        matched.withColumn("starts", F.count(F.when(in_place, 1)).over(ahead) == length)
        .withColumn("hit", in_place & F.max("starts").over(line.rangeBetween(1 - window, 0)))
        .withColumn("near", near >= F.least(F.lit(near_words), length))
        .filter("hit or near")
    )
    hits = stored(hits.select("doc", "item", "pos", "hit", "near"), "benchmark-hits")
    n_hit = hits.filter("hit").select("doc", "pos").distinct().groupBy("doc").agg(F.count(F.lit(1)).alias("n_hit"))
    ids = (
        hits.groupBy("doc", "item").agg(F.max("hit").alias("hit"), F.max("near").alias("near"))
        .join(items.select("item", F.explode("ids").alias("id")), "item")
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_set(F.when(F.col("hit"), F.col("id")))).alias("items"),
            F.sort_array(F.collect_set(F.when(F.col("near"), F.col("id")))).alias("near_items"),
        )
    )
    none = F.array().cast("array<string>")
    ends = postings.join(terms.filter("text = ''").select("term"), "term", "left_semi")
    return (
        ends.select("doc", F.col("id").alias(id_col), F.col("pos").cast("bigint").alias("n_words"))
        .join(n_hit, "doc", "left")
        .join(ids, "doc", "left")
        .select(
            id_col, "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"),
        )
    )
