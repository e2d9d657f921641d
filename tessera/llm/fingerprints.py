"""Document fingerprints that notice changed words and changed order.

Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Words of a k-mer, k-mers of a fingerprint, and bits that hold a k-mer's place:
# enough for the words of the longest text that a row can hold.
KMER = 3
KMERS = 64
PLACE_BITS = 30


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the order-sensitive MinHash fingerprint of column ``text``.

    Equal k-mers of three words are numbered by occurrence, and each is hashed
    with its number. Of the smallest hashes, each is joined with the next larger
    one, in the order in which the two stand in the text, and the pairs' hashes
    are the fingerprint. Equal texts have equal fingerprints. A null text counts
    as empty; texts of up to three words have few k-mers but at least one.
    Other columns stay as they are.
    """
    place = (1 << PLACE_BITS) - 1
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != name)).alias("row"), F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+").alias("words"))
    # Hash above, place below: sorting brings equal k-mers together, in the order of the text.
    after = ", ".join(f"get(words, i + {k})" for k in range(1, KMER))
    kmers = rows.select("row", F.expr(f"array_sort(transform(words, (w, i) -> shiftleft(xxhash64(w, {after}), {PLACE_BITS}) | i))").alias("kmers"))
    new = f"i = 0 OR shiftright(kmers[i], {PLACE_BITS}) <> shiftright(kmers[i - 1], {PLACE_BITS})"
    firsts = kmers.withColumn("firsts", F.expr(f"filter(sequence(0, size(kmers) - 1), i -> {new})"))
    numbered = f"shiftleft(xxhash64(shiftright(kmers[f], {PLACE_BITS}), n), {PLACE_BITS}) | (kmers[f + n] & {place})"
    occurrences = f"transform(firsts, (f, j) -> transform(sequence(0, coalesce(get(firsts, j + 1), size(kmers)) - f - 1), n -> {numbered}))"
    least = firsts.select("row", F.slice(F.sort_array(F.flatten(F.expr(occurrences))), 1, KMERS).alias("least"))
    pairs = f"""transform(slice(least, 1, greatest(size(least) - 1, 1)), (x, i) ->
        CASE WHEN size(least) = 1 THEN hash(shiftright(x, {PLACE_BITS}))
             WHEN (x & {place}) < (least[i + 1] & {place}) THEN hash(shiftright(x, {PLACE_BITS}), shiftright(least[i + 1], {PLACE_BITS}))
             ELSE hash(shiftright(least[i + 1], {PLACE_BITS}), shiftright(x, {PLACE_BITS})) END)"""
    return least.select("row.*", F.expr(pairs).alias(name))


def likeness(a: str, b: str) -> Column:
    """Share of common pairs in two fingerprints, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.expr(f"array_join(transform({fingerprint}, x -> right(lpad(hex(x), 8, '0'), 8)), '')")


def with_next(docs: DataFrame, columns: list[str], ranges: int | None = None) -> DataFrame:
    """Add ``next_<column>`` from the row with the next larger ``doc_id``; the last row takes the first's.

    Ids are cut into ``ranges`` of about equal size, each a window of its own;
    by default as many as the session has shuffle partitions, at least 200.
    A range also gets the first row of the one after it, which is dropped
    again. Rows without an id come first; rows with equal ids follow each
    other in the order of the columns.
    """
    ranges = ranges or max(200, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    fractions = [k / ranges for k in range(1, ranges)]
    least, cuts = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", fractions, 10 * ranges)).first()
    cuts = sorted({least, *cuts}) if least is not None else []
    at = F.size(F.filter(F.array(*(F.lit(c).cast("long") for c in cuts)), lambda c: c <= F.col("doc_id"))) if cuts else F.lit(0)
    at = F.when(F.col("doc_id").isNull(), 1).otherwise(at)
    own = docs.withColumn("_range", at).withColumn("_guest", F.lit(False))
    firsts = docs.where(F.col("doc_id").isin(cuts)).dropDuplicates(["doc_id"])
    guests = firsts.withColumn("_range", F.when(at == 1, len(cuts)).otherwise(at - 1)).withColumn("_guest", F.lit(True))
    order = Window.partitionBy("_range").orderBy("_guest", "doc_id")
    following = own.unionByName(guests).select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return following.where("NOT _guest").drop("_range", "_guest")


def run_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of the ``documents`` table against an edited text and the next document.

    The edited text has the second half of a document replaced by the start of
    the next one, which shows how far a fingerprint follows a large edit.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    near = with_next(with_fingerprint(docs, "text", "print"), ["text", "print"])
    near = near.withColumn("n_chars", F.length("text").cast("long"))
    edited = F.expr("concat(left(text, int(n_chars - n_chars div 2)), left(next_text, int(n_chars div 2)))")
    both = with_fingerprint(near.withColumn("edited", edited).drop("text", "next_text"), "edited", "edited_print")
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text("print").alias("fingerprint"),
        as_text("edited_print").alias("edited_fingerprint"),
        likeness("print", "edited_print").alias("near_edited"),
        likeness("print", "next_print").alias("near_next"),
    )
