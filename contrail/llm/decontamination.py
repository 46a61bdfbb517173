"""Finding benchmark passages in training documents through a stored positional inverted index.

The index holds one posting (term, document, position) for every word of the corpus, a term
being the word's 64-bit hash. It is written in segments, one for each task, sorted by term, so
a frequent word is spread over all segments and a look-up skips what it does not ask for. New
documents are added as further segments, and any number of benchmarks can be searched for.

A benchmark window can only occur where its rarest words stand at the right distance from each
other. So the index first tells how often each word of the benchmark occurs, and then gives the
postings of each window's rarest words. Every posting, less the word's place in the item, names
the position at which the item would have to start; where enough postings agree on it, the
document's words are compared with the item's. Postings that agree only roughly are reported
as matches in proximity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contrail.llm.texts import broadcast_within, delete_folder, id_and_text, lower_ascii, new_folder
from contrail.operators.joins import broadcast_if_small
from contrail.operators.lineage import cut

# Between words: ASCII characters other than digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RARE_WORDS = 3


def split_words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; the first and last entry may be empty."""
    return F.split(lower_ascii(text), BETWEEN_WORDS)


def add_postings(docs: DataFrame, index: str) -> None:
    """Adds the postings of all words of ``docs`` to the index in folder ``index``, made on first use.

    Positions count the entries of ``split_words``.
    """
    words = id_and_text(docs).select("doc_id", F.posexplode(split_words(F.col("text"))).alias("position", "word"))
    (words.where("word <> ''").select(F.xxhash64("word").alias("term"), "doc_id", "position")
     .sortWithinPartitions("term").write.mode("append").parquet(index))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """(item, item_id, item_words) for each distinct item that has words; ``item`` numbers them."""
    words = F.filter(split_words(F.coalesce("text", F.lit(""))), lambda w: w != "")
    return cut(benchmark.select("item_id", words.alias("item_words")).distinct().where(F.size("item_words") > 0)
               .withColumn("item", F.monotonically_increasing_id()))


def rare_places(items: DataFrame, frequency: DataFrame, window: int) -> DataFrame:
    """(item, place, term, needed, whole): the rarest words that occur of every window of the items.

    ``needed`` is how many of them must agree on a start for any window of the item to occur.
    A window with a word that the corpus lacks can only occur reworded; ``whole`` tells whether
    the word is also among the rarest of a window without such a word.
    """
    places = items.select("item", F.size("item_words").alias("length"), F.posexplode("item_words").alias("place", "word"))
    known = places.withColumn("term", F.xxhash64("word")).join(frequency, "term", "left")
    first = F.sequence(F.greatest(F.lit(0), F.col("place") - window + 1),
                       F.least(F.col("place"), F.greatest(F.lit(0), F.col("length") - window)))
    windows = known.withColumn("window", F.explode(first)).groupBy("item", "window").agg(
        F.count(F.lit(1)).alias("words"), F.count("frequency").alias("found"),
        F.sort_array(F.collect_list(F.when(F.col("frequency").isNotNull(), F.struct("frequency", "place", "term")))).alias("rarest"))
    rarest = windows.select(
        "item", F.least("words", F.lit(RARE_WORDS)).alias("needed"), F.expr("words = found").alias("whole"), F.explode(F.slice("rarest", 1, RARE_WORDS)).alias("r"))
    return rarest.groupBy("item", "r.place", "r.term").agg(F.min("needed").alias("needed"), F.max("whole").alias("whole"))


def candidate_starts(postings: DataFrame, rare: DataFrame, proximity: int) -> DataFrame:
    """(doc_id, item, starts, near): where items may start in documents.

    ``starts`` are the positions on which enough rare words of the item agree exactly, ``near``
    those from which enough of them stand within about ``proximity`` words of their places.
    """
    # One exchange serves all groupings below.
    rows = postings.join(broadcast_if_small(rare), "term").select(
        "doc_id", "item", (F.col("position") - F.col("place")).alias("start"), "needed", "whole",
        F.expr("shiftleft(1L, place % 64)").alias("place")).repartition("doc_id", "item")
    # Most documents hold a single rare word of an item; they go before anything is grouped.
    pair = Window.partitionBy("doc_id", "item")
    rows = (rows.withColumn("together", F.expr("bit_or(place)").over(pair)).withColumn("least", F.min("needed").over(pair))
            .where("bit_count(together) >= least"))
    starts = rows.groupBy("doc_id", "item", "start").agg(
        F.count(F.lit(1)).alias("agreeing"), F.min("needed").alias("needed"), F.max("whole").alias("whole"),
        F.expr("bit_or(place)").alias("places"))
    around = F.explode(F.array(F.floor(F.col("start") / proximity) * 2, F.floor(F.col("start") / proximity + 0.5) * 2 + 1))
    return (starts.withColumn("stretch", around).groupBy("doc_id", "item", "stretch")
            .agg(F.expr("bit_count(bit_or(places))").alias("together"), F.min("needed").alias("needed"), F.min("start").alias("near"),
                 F.collect_set(F.when(F.col("whole") & (F.col("agreeing") >= F.col("needed")), F.col("start"))).alias("starts"))
            .where("together >= needed")
            .groupBy("doc_id", "item").agg(F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts"),
                                           F.collect_set(F.greatest("near", F.lit(0))).alias("near")))


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, proximity: int = 8, index: str | None = None) -> DataFrame:
    """For every document the benchmark windows that occur in it.

    A window is ``window`` consecutive words of an item; an item of fewer words is one window.
    Returns (doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near, near): words of
    the document, words inside an occurrence of any window, items with occurring windows, the
    digest of their ids (sorted as text, joined by commas), the number of items of which three
    rare words stand in the right order within about ``proximity`` words, exact matches included,
    and where those items would start, written as item_id:position and joined by commas. A null
    text has no words. Repeated items count once; rows sharing a ``doc_id`` are each judged by
    their own text.

    ``index`` is a folder that ``add_postings`` filled with at least these documents. Without
    one, an index is written for this search alone and deleted after it.
    """
    texts = id_and_text(docs)
    items = benchmark_items(benchmark)
    used = index or new_folder(docs.sparkSession, "postings")
    if not index:
        add_postings(docs, used)
    postings = docs.sparkSession.read.schema(f"term long, doc_id {texts.schema['doc_id'].dataType.simpleString()}, position int").parquet(used)
    vocabulary = broadcast_if_small(items.select(F.explode("item_words").alias("word")).select(F.xxhash64("word").alias("term")).distinct())
    frequency = postings.join(vocabulary, "term").groupBy("term").agg(F.count(F.lit(1)).alias("frequency"))
    starts = candidate_starts(postings, cut(rare_places(items, frequency, window)), proximity)
    item_bytes = F.octet_length(F.array_join("item_words", " ")) + 16 * F.size("item_words")
    found = starts.join(broadcast_within(items, item_bytes), "item").withColumn("bytes", item_bytes + 8 * F.size("starts")).groupBy("doc_id").agg(
        F.collect_list(F.struct("item_id", "item_words", "starts")).alias("candidates"), F.sum("bytes").alias("bytes"),
        F.count(F.lit(1)).alias("n_near"),
        F.array_join(F.array_sort(F.flatten(F.collect_list(F.transform("near", lambda at: F.concat_ws(":", "item_id", at))))), ",").alias("near"))
    found = broadcast_within(cut(found), F.col("bytes") + F.length("near") + 64).drop("bytes").withColumnRenamed("doc_id", "_doc_id")
    if not index:
        delete_folder(docs.sparkSession, used)
    words = texts.select("doc_id", split_words(F.col("text")).alias("words"))
    length = f"least({window}, size(c.item_words))"
    matches = F.expr(f"""
        flatten(transform(candidates, c -> flatten(transform(c.starts, s -> transform(
            filter(sequence(0, size(c.item_words) - {length}), o -> s + o >= 0 AND
                slice(words, greatest(s + o, 0) + 1, {length}) = slice(c.item_words, o + 1, {length})),
            o -> struct(s + o AS start, s + o + {length} AS end, c.item_id AS item_id))))))""")
    # Words covered by the matches: each adds what lies beyond the end reached so far.
    covered = F.expr("""
        aggregate(array_sort(matches), struct(0L AS words, 0L AS reached), (a, m) -> struct(
            a.words + greatest(m.end - greatest(m.start, a.reached), 0L) AS words,
            greatest(a.reached, m.end) AS reached), a -> a.words)""")
    ids = F.expr("array_sort(array_distinct(transform(matches, m -> CAST(m.item_id AS string))))")
    n_words = F.expr("size(words) - int(words[0] = '') - int(size(words) > 1 AND element_at(words, -1) = '')")
    return (words.join(found, words["doc_id"].eqNullSafe(found["_doc_id"]), "left")
            .select("doc_id", n_words.cast("long").alias("n_words"), "n_near", "near",
                    F.coalesce(matches, F.expr("CAST(array() AS array<struct<start:bigint,end:bigint,item_id:bigint>>)")).alias("matches"))
            .select("doc_id", "n_words", covered.alias("n_hit"), ids.alias("ids"), "n_near", "near")
            .select("doc_id", "n_words", "n_hit", F.size("ids").cast("long").alias("n_items"),
                    F.sha2(F.array_join("ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), F.coalesce("near", F.lit("")).alias("near")))
