"""Find benchmark items that occur in training documents: a prefix-filtered containment join.

A window of an item can only occur where all of its word pairs do, so looking for its rarest pair
is enough.  Pairs are counted over all documents, each window is looked up by its rarest one, and every
hit is compared word by word.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.llm.storage import saved
from caresight.sources.tables import read_table

BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_words(text: F.Column) -> F.Column:
    """Words: letters, digits and any characters beyond ASCII."""
    return F.array_remove(F.split(text, BETWEEN), "")


def words(text: F.Column) -> F.Column:
    """Words with A-Z as a-z."""
    return split_words(F.translate(text, UPPER, LOWER))


def _pairs(docs: DataFrame) -> DataFrame:
    """Every place of every text with a hash of the word there and the next one (``pair``; null at the end).

    Lower-casing here also folds letters beyond A-Z.  That is quicker and can only add candidates.
    """
    split = docs.filter("text is not null and id is not null").select("id", split_words(F.lower("text")).alias("word"))
    both = split.select("id", F.posexplode(F.arrays_zip("word", F.expr("slice(word, 2, size(word))").alias("next"))).alias("at", "two"))
    return both.select("id", "at", F.xxhash64("two.word", "two.next").alias("pair"))


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """The distinct word windows of all items: window (its words), and the items that have it."""
    split = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words")).filter("size(words) > 0")
    starts = split.withColumn("start", F.explode(F.expr(f"sequence(1, greatest(1, size(words) - {length - 1}))")))
    return starts.groupBy(F.expr(f"slice(words, start, {length})").alias("window")).agg(F.collect_set("item_id").alias("items"))


def contamination(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Tell per document (columns id and text) which benchmark items (item_id and text) it holds.

    An item occurs where ``length`` of its consecutive words do, or all of them if it has fewer.  Adds ``n_words``,
    ``n_hit`` (words inside any occurrence), ``item_ids`` (sorted as strings) and ``spans`` (first word and
    number of words of each stretch of hit words).  A null text and a null item have no words.  Rows with the same
    id are judged one by one.  Rows with a null id are never searched.  Empty tables give no hits.
    """
    windows = saved(item_windows(items.filter("item_id is not null"), length).withColumn("window_id", F.xxhash64("window")), "item-windows")
    pairs = windows.select("window_id", F.posexplode("window").alias("offset", "word"), "window").select(
        "window_id", "offset", F.expr("xxhash64(lower(word), lower(get(window, offset + 1)))").alias("pair"), F.size("window").alias("n"))
    pairs = saved(pairs.filter("offset < n - 1 or n = 1"), "item-pairs")
    # a single word has no pair of its own: it is looked up word by word, which costs nothing without such items
    single = windows.filter("size(window) = 1").select("window_id", F.expr("lower(window[0])").alias("word"))
    counts = _pairs(docs).join(pairs.filter("n > 1").select("pair").distinct(), "pair").groupBy("pair").count()
    rarest = (pairs.filter("n > 1").join(counts, "pair").groupBy("window_id")
              .agg(F.min(F.struct("count", "pair", "offset")).alias("best"), F.count("*").alias("present"), F.max("n").alias("n")))
    # a window with a pair that no document has can't occur
    prefix = saved(rarest.filter("present = n - 1").select("window_id", "best.pair", "best.offset"), "window-prefixes")
    found = _pairs(docs).join(prefix, "pair").select("id", "window_id", (F.col("at") - F.col("offset")).alias("start"))
    lone = (docs.filter("text is not null and id is not null").select("id", F.posexplode(split_words(F.lower("text"))).alias("start", "word"))
            .join(single, "word").select("id", "window_id", "start"))
    places = (found.filter("start >= 0").union(lone).join(windows, "window_id").groupBy("id")
              .agg(F.sort_array(F.collect_list(F.struct("start", "window", "items"))).alias("places")))
    checked = (docs.join(places, "id", "left").withColumn("_words", words(F.col("text")))
               .withColumn("_hits", F.expr("filter(places, p -> p.start + size(p.window) <= size(_words) and slice(_words, p.start + 1, size(p.window)) = p.window)")))
    # starts are in order, so a stretch grows as long as the next occurrence begins inside it or right behind it
    spans = F.expr("""aggregate(_hits, cast(array() as array<struct<start: int, n: int>>), (done, p) ->
        if(size(done) > 0 and p.start <= element_at(done, -1).start + element_at(done, -1).n,
           concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start,
                  'n', greatest(element_at(done, -1).n, p.start + size(p.window) - element_at(done, -1).start)))),
           concat(done, array(named_struct('start', p.start, 'n', size(p.window))))))""")
    return (checked.withColumn("n_words", F.coalesce(F.greatest(F.size("_words"), F.lit(0)), F.lit(0)).cast("long"))
            .withColumn("spans", F.coalesce(spans, F.expr("cast(array() as array<struct<start: int, n: int>>)")))
            .withColumn("n_hit", F.expr("aggregate(spans, 0L, (n, s) -> n + s.n)"))
            .withColumn("item_ids", F.coalesce(F.expr("array_sort(array_distinct(flatten(transform(_hits, p -> p.items))))"), F.array().cast("array<string>")))
            .drop("_words", "_hits", "places"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = read_table(spark, sf_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    found = contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
