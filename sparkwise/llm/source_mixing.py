"""Mix the sources of a corpus to target weights.

1. The words of each source, document after document by doc_id, are cut into
   blocks of ``BLOCK_WORDS``.
2. Each source gets as many output slots as its target needs.  Every slot draws
   one of the output shards, so a source's counts over the shards are a
   multinomial sample, and each shard sees the sources near their weights.
3. A pseudorandom permutation of the source's block numbers says which block a
   slot takes.  It starts over when all blocks have been taken, so no block
   comes a second time before all have come once.
4. Slots and blocks join on source and block number.

Everything is drawn from hashes of the seed, so reruns agree.  Texts take no part
until ``mixed_documents`` cuts them.

Defined results: null and blank texts have size 0 and are never taken.  A null
source is a source of its own, last in order.  Rows without a doc_id, or with a
repeated one, are documents of their own.  If no source has words, all targets are 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.llm.ordering import numbered_documents, with_running_totals
from sparkwise.llm.storage import stored
from sparkwise.llm.words import ASCII_SPACE, WORD_WITH_SPACE, word_count
from sparkwise.sources.tables import read_table

BLOCK_WORDS = 128
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SHARD_BLOCKS = 8192
SEED = 20
PERMUTATION_ROUNDS = 12
# Slots that one task writes out at once.
SLOT_RUN = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add each source's number and its target to a table of ``source`` and ``source_size``.

    All targets together equal all sizes.  They follow the weights, but stop at
    ``max_repeats`` times the source's size; what is cut off goes to the others.
    """
    order = [F.col("source").asc_nulls_last()]
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    numbered = with_running_totals(sizes, order, {"source_no": F.lit(1)})
    sources = stored(
        numbered.withColumns({"weight": weight, "most": F.col("source_size") * max_repeats}), "sources"
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, None
    while True:
        # Sources whose share at this level is beyond their limit are full; the rest share what is left.
        is_full = F.col("most") <= F.col("weight") * F.lit(level)
        count, taken, open_weight = sources.agg(
            F.count_if(is_full),
            F.coalesce(F.sum(F.when(is_full, F.col("most"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0)),
        ).first()
        if count == full or not open_weight:
            break
        level, full = (total - taken) / open_weight, count
    return sources.withColumn(
        "target", F.least(F.col("most").cast("double"), F.col("weight") * F.lit(float(level)))
    ).drop("weight", "most")


def permuted(index: Column, size: Column, key: Column) -> Column:
    """Pseudorandom permutation of 0 .. size-1: rounds that swap an index with a partner or not."""

    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, turn), size) - x, size)
        coin = F.xxhash64(key, turn, F.greatest(x, partner)).bitwiseAND(F.lit(1))
        return F.when(coin == 1, partner).otherwise(x)

    turns = F.array(*[F.lit(turn) for turn in range(PERMUTATION_ROUNDS)])
    return F.aggregate(turns, index.cast("long"), swap)


def output_slots(sources: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """One row per slot: its source, pass over the source, block and output shard.

    ``sources`` comes from ``source_targets``.
    """
    total = sources.agg(F.sum("target")).first()[0] or 0
    shards = max(1, round(total / block_words / SHARD_BLOCKS))
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.round(F.col("target") * blocks / F.col("source_size")).cast("long")
    runs = (
        sources.where("source_size > 0")
        .select("source_no", blocks.alias("n_blocks"), slots.alias("n_slots"))
        .where("n_slots > 0")
        .withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("n_slots") - 1) / SLOT_RUN))))
    )
    # A source may fill most of the mix: its runs are dealt out before they become slots.
    dealt = runs.repartition(max(1, round(total / block_words / SLOT_RUN)), "source_no", "run")
    start = F.col("run") * SLOT_RUN
    slot = F.explode(F.sequence(start, F.least(start + SLOT_RUN, F.col("n_slots")) - 1))
    key = F.xxhash64(F.lit(seed), "source_no")
    return dealt.withColumn("slot", slot).select(
        "source_no",
        "slot",
        F.floor(F.col("slot") / F.col("n_blocks")).cast("int").alias("pass"),
        permuted(F.col("slot") % F.col("n_blocks"), F.col("n_blocks"), key).alias("block"),
        F.pmod(F.xxhash64(F.lit(seed), "source_no", "slot"), F.lit(shards)).alias("shard"),
    )


def mix_plan(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Documents with their sizes and targets, and the spans of words that the mix takes.

    A span is (row_no, doc_id, first_word, n_words) with the shard and slot that
    takes it and ``pass``, which counts the times its block has come before.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    order = [F.col("source").asc_nulls_last(), F.col("doc_id").asc_nulls_last()]
    placed = stored(
        with_running_totals(sizes, order, {"row_no": F.lit(1), "start": F.col("size")}), "placed"
    )
    by_source = placed.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("start").alias("source_start")
    )
    sources = stored(source_targets(by_source), "targets")
    same_source = F.col("p.source").eqNullSafe(F.col("s.source"))
    known = placed.alias("p").join(sources.alias("s"), same_source).select(
        "p.doc_id",
        "row_no",
        "size",
        "source_no",
        "source_size",
        "target",
        (F.col("start") - F.col("source_start")).alias("start"),
    )
    block = F.explode(
        F.sequence(
            F.floor(F.col("start") / block_words),
            F.floor((F.col("start") + F.col("size") - 1) / block_words),
        )
    )
    pieces = known.where("size > 0").withColumn("block", block)
    first = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    last = F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size"))
    pieces = pieces.select(
        "source_no", "block", "row_no", "doc_id", first.alias("first_word"), (last - first).alias("n_words")
    )
    # Written first, so that their real size decides how they are joined.
    slots = stored(output_slots(sources, block_words, seed), "slots")
    spans = slots.join(pieces, ["source_no", "block"])
    return known, spans


def mixed_documents(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """The mix as documents: one row for each pass in which a document is taken.

    A pass that takes the whole document keeps its text as it is; otherwise the
    text is what the taken blocks hold of it, in order.  A column ``n_chars`` is
    brought up to date.
    """
    rows = numbered_documents(docs)
    numbered = rows.select(F.col("row_no").alias("doc_id"), "doc.source", "doc.text")
    _, spans = mix_plan(numbered, block_words, seed)
    span = F.struct("first_word", "n_words")
    takes = (
        spans.groupBy(F.col("doc_id").alias("row_no"), "pass")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"), F.sum("n_words").alias("taken"))
        .groupBy("row_no")
        .agg(F.collect_list(F.struct("taken", "spans")).alias("passes"))
    )
    joined = rows.join(takes, "row_no").select("doc", F.explode("passes").alias("take"))
    words = F.split(F.ltrim("doc.text", F.lit(ASCII_SPACE)), WORD_WITH_SPACE)
    cut = joined.withColumn(
        "words", F.when(F.col("take.taken") < word_count(F.col("doc.text")), words)
    )
    part = F.array_join(
        F.flatten(
            F.transform(
                "take.spans",
                lambda s: F.slice("words", (s["first_word"] + 1).cast("int"), s["n_words"].cast("int")),
            )
        ),
        "",
    )
    text = F.when(F.col("words").isNull(), F.col("doc.text")).otherwise(part)
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[changed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document and where they go, beside its source's size and target.

    ``shards`` lists the output shards whose slots drew blocks of the document.
    """
    known, spans = mix_plan(read_table(spark, data_dir, "documents"))
    taken = spans.groupBy("row_no").agg(
        F.sum("n_words").alias("taken"), F.sort_array(F.collect_set("shard")).alias("shards")
    )
    return known.join(taken, "row_no", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.coalesce("shards", F.array().cast("array<bigint>")).alias("shards"),
    )
