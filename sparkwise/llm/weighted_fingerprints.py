"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur.  Each of ``SAMPLES``
positions of a fingerprint draws one (word, level) pair: gamma and uniform numbers
that depend only on the position and the word turn the weight into a level and a
rank, and the lowest rank wins.  Two texts draw the same pair with a probability
equal to the generalised Jaccard similarity of their weights, so the share of equal
positions estimates it (standard error at most 0.5 / sqrt(SAMPLES)).

All of it is column expressions: words become rows, and a grouped ``min_by`` per
position picks the samples.

Defined results: null, empty and blank texts have a fingerprint of zeros, alike to
each other and to nothing else.  Equal texts have equal fingerprints.  Every row is a
document of its own, whether it has a doc_id or shares one with others; rows without
one come last, and those that share one follow each other in stored order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.llm.ordering import numbered_documents, with_running_totals
from sparkwise.llm.storage import stored
from sparkwise.llm.words import word_array
from sparkwise.sources.tables import read_table

SAMPLES = 32
# Positions that one grouped row fills; more would make the generated code too large to be compiled.
POSITIONS_A_ROW = 4
# Hexadecimal digits of one position.
DIGITS = 4


def _uniform(bits: Column, shift: int, width: int) -> Column:
    """A number between 0 and 1, both excluded, from ``width`` bits of a hash."""
    part = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1))
    return (part + F.lit(0.5)) * F.lit(2.0**-width)


def sample_of(word_hash: Column, log_weight: Column, position: Column) -> tuple[Column, Column]:
    """The (word, level) pair that a word offers for a position, as one number, and its rank."""
    a = F.xxhash64(word_hash, 2 * position)
    b = F.xxhash64(word_hash, 2 * position + 1)
    scale = -F.log(_uniform(a, 0, 24) * _uniform(a, 24, 24))
    shift = _uniform(a, 48, 16)
    cost = -F.log(_uniform(b, 0, 32) * _uniform(b, 32, 32))
    level = F.floor(log_weight / scale + shift)
    rank = cost * F.exp(-scale * (level - shift + 1))
    return word_hash.bitwiseXOR(F.shiftleft(level, 20)), rank


def fingerprint_text(samples: list[Column]) -> Column:
    """Samples as hexadecimal digits; zeros where there are none."""
    top = F.lit((1 << 4 * DIGITS) - 1)
    parts = [
        F.lpad(F.hex(F.when(s.isNull(), F.lit(0)).otherwise(F.xxhash64(s).bitwiseAND(top))), DIGITS, "0")
        for s in samples
    ]
    return F.lower(F.concat(*parts))


def weighted_fingerprints(words: DataFrame, key: str, weights: dict[str, str]) -> DataFrame:
    """Fingerprints of all keys: ``weights`` maps a new column to the weight column it samples.

    ``words`` has one row per key and word, with the word's hash in ``word``.  Keys
    without any word are missing from the result.
    """
    steps = F.array(*[F.lit(step) for step in range(SAMPLES // POSITIONS_A_ROW)])
    logs = {f"_{weight}": F.log(F.when(F.col(weight) > 0, F.col(weight))) for weight in weights.values()}
    stepped = words.withColumns(logs).withColumn("step", F.explode(steps))
    picks = []
    for name, weight in weights.items():
        for k in range(POSITIONS_A_ROW):
            position = F.col("step") * POSITIONS_A_ROW + k
            value, rank = sample_of(F.col("word"), F.col(f"_{weight}"), position)
            picks.append(F.min_by(value, rank).alias(f"{name}_{k}"))
    parts = stepped.groupBy(key, "step").agg(*picks)
    texts = [
        fingerprint_text([F.col(f"{name}_{k}") for k in range(POSITIONS_A_ROW)]).alias(name)
        for name in weights
    ]
    ordered = F.array_sort(F.collect_list(F.struct("step", *texts)))
    whole = parts.groupBy(key).agg(ordered.alias("parts"))
    return whole.select(key, *[F.array_join(F.col(f"parts.{name}"), "").alias(name) for name in weights])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal positions of two fingerprints."""
    equal = [
        (F.substring(a, 1 + DIGITS * p, DIGITS) == F.substring(b, 1 + DIGITS * p, DIGITS)).cast("int")
        for p in range(SAMPLES)
    ]
    return sum(equal[1:], equal[0]) / F.lit(float(SAMPLES))


def in_a_ring(docs: DataFrame) -> DataFrame:
    """row_no, doc_id, n_chars, and next_no: the row of the next lower doc_id, or of the highest for the lowest."""
    sizes = docs.select("row_no", "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"))
    order = [F.col("doc_id").asc_nulls_first(), F.col("row_no").desc()]
    ring = stored(with_running_totals(sizes, order, {"place": F.lit(1)}), "ring")
    total = ring.count()
    lower = ring.select(F.col("row_no").alias("next_no"), ((F.col("place") + 1) % F.lit(max(total, 1))).alias("place"))
    return ring.join(lower, "place").select("row_no", "doc_id", "n_chars", "next_no")


def with_edited_text(docs: DataFrame, ring: DataFrame) -> DataFrame:
    """Replace the last third of each text by the start of the next document's."""
    texts = docs.select("row_no", F.coalesce("text", F.lit("")).alias("text"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    asked = ring.select(F.col("next_no").alias("row_no"), F.col("row_no").alias("to_no"), cut.alias("n_new"))
    starts = (
        texts.alias("t")
        .join(asked.alias("a"), "row_no")
        .select("to_no", "n_new", F.substring("text", F.lit(1), F.col("n_new")).alias("start"))
    )
    kept = F.substring("text", F.lit(1), (F.length("text") - F.col("n_new")))
    return texts.join(starts, F.col("row_no") == F.col("to_no")).select(
        "row_no", "text", F.concat(kept, "start").alias("edited")
    )


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and its edited text, and how alike they and the next text's are."""
    docs = numbered_documents(docs.select("doc_id", "text")).select("row_no", "doc.doc_id", "doc.text")
    ring = stored(in_a_ring(docs), "ring")
    # From here on, rows stay where the joins by row_no put them: words are never dealt out again.
    texts = with_edited_text(docs, ring)
    words = texts.select(
        "row_no",
        F.explode(
            F.concat(
                F.transform(word_array(F.col("text")), lambda w: F.struct(F.xxhash64(w).alias("word"), F.lit(1).alias("a"), F.lit(0).alias("b"))),
                F.transform(word_array(F.col("edited")), lambda w: F.struct(F.xxhash64(w).alias("word"), F.lit(0).alias("a"), F.lit(1).alias("b"))),
            )
        ).alias("w"),
    )
    weighted = words.groupBy("row_no", F.col("w.word").alias("word")).agg(
        F.sum("w.a").alias("a"), F.sum("w.b").alias("b")
    )
    prints = weighted_fingerprints(weighted, "row_no", {"fingerprint": "a", "edited_fingerprint": "b"})
    sums = texts.select("row_no", F.sha2("edited", 256).alias("edited_sha256"))
    blank = F.lit("0" * DIGITS * SAMPLES)
    known = stored(
        sums.alias("s")
        .join(prints.alias("p"), "row_no", "left")
        .select(
            "row_no",
            "edited_sha256",
            F.coalesce("fingerprint", blank).alias("fingerprint"),
            F.coalesce("edited_fingerprint", blank).alias("edited_fingerprint"),
        ),
        "weighted_fingerprints",
    )
    others = known.select(F.col("row_no").alias("other_no"), F.col("fingerprint").alias("next_fingerprint"))
    return (
        known.alias("k")
        .join(ring.alias("r"), "row_no")
        .join(others, F.col("next_no") == F.col("other_no"))
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, its edited text, and compare."""
    return edit_likeness(read_table(spark, data_dir, "documents").select("doc_id", "text"))
