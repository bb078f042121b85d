"""Document fingerprints by one-permutation MinHash, in Spark functions only.

Every shingle of five words is hashed once. The top byte of a hash is its bin,
and each bin keeps its smallest hash. An empty bin borrows from the first
non-empty bin on a route of its own that is the same for all documents
(densification). Of each bin the fingerprint keeps the 4 lowest bits; two
different values agree in those with a chance of 1/16, for which the likeness is
corrected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


BINS = 256
_BITS = 4
_PER_LONG = 64 // _BITS
# Multipliers of the routes' first steps; later steps reach every bin.
_ROUTES = (77, 181, 109, 213)
_EMPTY = 0x00FFFFFFFFFFFFFF


def _number(bin_: Column) -> Column:
    """A hash's bin, from 0 in ascending order of signed hashes."""
    return F.shiftright(bin_, 56) + BINS // 2


def word_hashes(text: Column) -> Column:
    """A hash for each word of a text, in order."""
    words = F.filter(F.split(F.lower(text), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the packed bins of column ``text``, null without words.

    Each step is a column of its own, so that Spark computes it once a row."""
    words, bins = f"{name}_words", f"{name}_bins"
    df = df.withColumn(words, word_hashes(F.col(text)))
    every = F.array(*(F.lit(((b - BINS // 2) << 56) | _EMPTY) for b in range(BINS)))
    shingles = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 4, F.lit(1))),
        lambda x, i: F.xxhash64(x, *(F.get(F.col(words), i + k) for k in range(1, 5))))
    df = df.withColumn(bins, F.when(F.size(words) > 0, F.sort_array(F.concat(shingles, every)))).drop(words)
    # The lowest of each bin; a bin without shingles has only its end mark.
    df = df.withColumn(bins, F.filter(
        bins, lambda x, i: (i == 0) | (F.shiftright(x, 56) != F.shiftright(F.get(F.col(bins), i - 1), 56))))

    def free(x: Column) -> Column:
        return x.bitwiseAND(F.lit(_EMPTY)) == _EMPTY

    def borrow(step: int) -> Callable[[Column, Column], Column]:
        """Fill an empty bin from another one; after all steps it has tried every bin."""
        def fill(x: Column, i: Column) -> Column:
            other = ((i * _ROUTES[step] + 31 * step + 17) % BINS if step < len(_ROUTES)
                     else i.bitwiseXOR(F.lit(1 << (step - len(_ROUTES)))))
            return F.when(free(x), F.get(F.col(bins), other)).otherwise(x)

        return fill

    for step in range(len(_ROUTES) + BINS.bit_length() - 1):
        df = df.withColumn(bins, F.when(F.exists(bins, free), F.transform(bins, borrow(step))).otherwise(F.col(bins)))
    # The bits depend on the bin too, or one borrowed value would agree everywhere or nowhere.
    df = df.withColumn(bins, F.transform(bins, lambda x, i: F.xxhash64(x, i).bitwiseAND(F.lit((1 << _BITS) - 1))))
    packed = F.transform(
        F.sequence(F.lit(0), F.lit(BINS // _PER_LONG - 1)),
        lambda k: F.aggregate(F.slice(bins, k * _PER_LONG + 1, F.lit(_PER_LONG)), F.lit(0).cast("long"),
                              lambda row, x: F.shiftleft(row, _BITS).bitwiseOR(x)))
    return df.withColumn(name, F.when(F.col(bins).isNotNull(), packed)).drop(bins)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingle sets behind two fingerprints."""
    differ = F.lit(0)
    for k in range(BINS // _PER_LONG):
        x = F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k)))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        differ = differ + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    chance = 1 / (1 << _BITS)
    return (F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0)
            .otherwise(F.greatest(F.lit(0.0), (1 - differ / BINS - chance) / (1 - chance))))


def printable(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal text; empty without words."""
    return F.coalesce(F.concat(*(F.lpad(F.hex(F.get(fingerprint, F.lit(k))), 16, "0") for k in range(BINS // _PER_LONG))),
                      F.lit(""))


def with_next(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller ``doc_id``.

    After the smallest comes the largest; null is the smallest. Rows are dealt
    by ranges of doc_id, and each range also gets the first row of the next one."""
    spark = df.sparkSession
    place = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)).cast("long"))
    df = df.withColumn("_place", place)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) * 8
    bounds = df.agg(F.percentile_approx("_place", [k / parts for k in range(1, parts)], 100 * parts)).first()[0] or []
    splits = [float("-inf"), *sorted({0.0, *map(float, bounds)}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_at", outputCol="_range")
    df = ranged.transform(df.withColumn("_at", F.col("_place").cast("double"))).drop("_at")
    # At most one row for each range.
    heads = df.groupBy("_range").agg(F.max("_place").alias("_place"))
    order = Window.orderBy("_range")
    heads = heads.select("_place", F.coalesce(F.lead("_range").over(order), F.min("_range").over(Window.partitionBy()))
                         .alias("_to"))
    extra = (df.join(F.broadcast(heads), "_place").withColumn("_range", F.col("_to")).drop("_to")
             .withColumn("_extra", F.lit(True)))
    rows = df.withColumn("_extra", F.lit(False)).unionByName(extra)
    follow = Window.partitionBy("_range").orderBy("_extra", F.desc("_place"), *columns)
    return (rows.select("*", *(F.lead(c).over(follow).alias(f"next_{c}") for c in columns)).where(~F.col("_extra"))
            .drop("_extra", "_range", "_place"))


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of each document and of an edited form of it, and how alike they are.

    documents: ``doc_id`` and ``text``; other columns are ignored, null text counts as
    empty. In the edited form the document's last half, rounded down, is replaced by
    as much of the start of the next document in descending doc_id; after the last
    comes the first. Two texts without words are alike (1), one without is not (0)."""
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    paired = with_next(with_fingerprint(texts, "text", "print"), ["text", "print"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = (paired.withColumn("n_chars", F.char_length("text").cast("long"))
              .withColumn("edited", F.concat(F.expr("left(text, int(n_chars - floor(n_chars / 2)))"),
                                             F.substring("next_text", F.lit(1), half)))
              .drop("next_text", "text"))
    done = with_fingerprint(edited, "edited", "edited_print")
    return done.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        printable(F.col("print")).alias("fingerprint"), printable(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"))
