"""Mixing sources to target weights by a low-discrepancy schedule of equal blocks of words.

Each source's documents are shuffled onto a line of words that is cut into equal blocks.  The
multiples of the golden ratio, taken modulo one, are mapped through the sources' cumulative
shares; they fall evenly, so every stretch of the schedule holds the sources in near their target
proportions.  The n-th slot of a source takes its n-th block.  Once past the end, a source starts
over, at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petaspark.llm.running_sum import with_running_sum

GOLDEN = 0.6180339887498949
#: Weights of the sources in code point order, repeating, and the mix's size against all sources.
WEIGHTS, EPOCHS = (3, 1, 2), 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 1024
#: Cells of the unit interval by which points find their source with an equi-join.
CELLS = 4096


def source_targets(sized: DataFrame) -> DataFrame:
    """One row a source: ``source, source_no, source_size, target``, from ``sized(source, size)``.

    A source gets its weight's share of the mix but at most ``MOST_REPEATS`` times its size; what
    is above goes to the others by weight.  With the sources in the order in which a growing common
    share fills them, each is full if the share left for it and all later ones reaches its limit.
    """
    by_name, by_limit = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("limit", "source_no")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("source_no") % len(WEIGHTS) + 1).cast("int")))
               .withColumn("limit", MOST_REPEATS * F.col("source_size") / F.col("weight"))
               .withColumn("left_words", EPOCHS * F.sum("source_size").over(everything)
                           - F.coalesce(F.sum(MOST_REPEATS * F.col("source_size")).over(earlier), F.lit(0)))
               .withColumn("left_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
               .withColumn("share", F.col("left_words") / F.col("left_weight")))
    open_share = F.min(F.when(F.col("limit") > F.col("share"), F.struct("limit", "source_no", "share"))).over(everything)["share"]
    full = MOST_REPEATS * F.col("source_size")
    target = F.least(full, F.coalesce(F.col("weight") * open_share, full)).cast("double")
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def schedule(targets: DataFrame) -> DataFrame:
    """``slot, source_no, block``: which source's which block comes at each place of the mix."""
    spark = targets.sparkSession
    needed = (targets.select("source_no", F.ceil(F.col("target") / BLOCK_WORDS).alias("blocks")).where("blocks > 0")
              .withColumn("high", F.sum("blocks").over(Window.orderBy("source_no"))).checkpoint())
    total = needed.agg(F.coalesce(F.max("high"), F.lit(0))).first()[0]
    cells = needed.select("source_no", (F.col("high") / total).alias("to"), ((F.col("high") - F.col("blocks")) / total).alias("from"))
    cells = cells.withColumn("cell", F.explode(F.sequence(F.floor(F.col("from") * CELLS), F.floor(F.col("to") * CELLS))))
    point = F.pmod((F.col("id") + 1) * F.lit(GOLDEN), F.lit(1.0))
    slots = (spark.range(total).select(F.col("id").alias("slot"), point.alias("point"))
             .withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell")
             .where("point >= `from` and point < `to`").select("slot", "source_no", F.lit(1).alias("one")))
    ranked = with_running_sum(slots, "source_no", F.col("slot"), "one", "block", F.floor(F.col("slot") / 65536))
    ranked = ranked.select("slot", "source_no", "block").checkpoint()
    found = ranked.groupBy("source_no").agg(F.count("*").alias("found"))
    missing = (needed.join(found, "source_no", "left").withColumn("found", F.coalesce("found", F.lit(0)))
               .where("found < blocks").withColumn("block", F.explode(F.sequence("found", F.col("blocks") - 1)))
               .select((F.col("block") + total).alias("slot"), "source_no", "block"))
    return ranked.join(needed, "source_no").where("block < blocks").select("slot", "source_no", "block").union(missing)


def mixed_pieces(documents: DataFrame) -> DataFrame:
    """The mix of ``documents(doc_id, text, source)``, one row a piece of a document.

    ``doc_id, size, source_size, target, place, slot, first_word, n_words``: the words from
    ``first_word`` on come at ``slot``.  ``place`` tells rows apart that share a ``doc_id``.
    Documents that the mix leaves out have one row with null ``slot`` and no words; those without
    words, with null or empty text, are among them.  A null source is a source like others, an
    empty table gives an empty mix, and the same rows always give the same mix.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = documents.select("doc_id", "source", words.alias("size"), F.xxhash64("doc_id", "text").alias("shuffled")).checkpoint()
    targets = source_targets(sized).checkpoint()
    known = F.broadcast(targets) if targets.count() <= CELLS else targets
    rows = sized.join(known.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    placed = with_running_sum(rows.where("size > 0"), "source_no", F.struct("shuffled", "doc_id"), "size", "place",
                              F.shiftright("shuffled", 50))
    last = F.least(F.col("start") + F.col("size"), F.floor("target"))
    reached = (placed.withColumn("start", F.explode(F.array("place", F.col("place") + F.col("source_size"))))
               .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS),
                                                         F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)))))
    begin = F.greatest("start", F.col("block") * BLOCK_WORDS)
    n_words = F.greatest(F.least(last, (F.col("block") + 1) * BLOCK_WORDS) - begin, F.lit(0))
    taken = reached.join(schedule(targets), ["source_no", "block"], "left")
    keys = ["doc_id", "size", "source_size", "target"]
    pieces = taken.select(*keys, F.struct("source_no", "place").alias("place"), "slot", (begin - F.col("start")).alias("first_word"),
                          F.when(F.col("slot").isNull(), 0).otherwise(n_words).alias("n_words"))
    empty = rows.where("size = 0").select(*keys, F.lit(None).alias("place"), F.lit(None).alias("slot"),
                                          F.lit(0).alias("first_word"), F.lit(0).alias("n_words"))
    return pieces.union(empty)


def mix_report(documents: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken, slot`` of every row.

    ``taken`` is how many of its words the mix takes, and ``slot`` the first place of the schedule
    that takes some; null if none does.
    """
    pieces = mixed_pieces(documents)
    keys = ["doc_id", "size", "source_size", "target"]
    taken = pieces.where("size > 0").groupBy(*keys, "place").agg(
        F.sum("n_words").alias("taken"), F.min(F.when(F.col("n_words") > 0, F.col("slot"))).alias("slot")).drop("place")
    return taken.union(pieces.where("size = 0").select(*keys, F.lit(0).cast("long"), F.lit(None).cast("long")))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` as often as the mix takes them: not at all, once or twice.

    Only whole documents are returned, so one that a source's target cuts counts as taken if at
    least half of it is.
    """
    times = (mix_report(documents).where("size > 0").groupBy("doc_id")
             .agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("times")).where("times > 0"))
    again = times.select(F.col("doc_id").alias("_doc_id"), F.explode(F.array_repeat(F.lit(1), F.col("times"))).alias("_time"))
    return documents.join(again, F.col("doc_id") == F.col("_doc_id")).drop("_doc_id", "_time")
