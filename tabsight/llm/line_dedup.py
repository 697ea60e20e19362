"""Line deduplication with DataFrame functions only: exact repeats and lines one edit apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.llm.shared import stored

SPACES = " \t\r\f\x0b"
# Halves are compared at lengths rounded down to this step, so that lines one character apart mostly share one length.
HALF_STEP = 8


def _half(length: Column) -> Column:
    return (F.floor(length / (2 * HALF_STEP)) * HALF_STEP).cast("int")


def _lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Non-blank lines, trimmed, with their document and position."""
    text = F.col(text_column)
    return (docs.where(F.col(id_column).isNotNull())
            .select(F.col(id_column).alias("id"), F.xxhash64(text).alias("version"), F.posexplode(F.split(text, "\n")))
            .select("id", "version", "pos", F.trim("col", F.lit(SPACES)).alias("line")).where("line <> ''"))


def _first_lines(lines: DataFrame, min_edit_chars: int) -> DataFrame:
    """Each distinct line (as two hashes), where it comes first, and hashes of its two halves.

    An edit leaves the first or the last half of a line alone, so only lines
    that share a half with another one can be one edit apart. A line whose
    length minus one rounds to another half emits that one too.
    """
    length = F.char_length("line")
    keys = {}
    for name, half, when in (("", _half(length), length >= min_edit_chars),
                             ("_less", _half(length - 1), (length > min_edit_chars) & (_half(length) != _half(length - 1)))):
        keys["head" + name] = F.when(when, F.xxhash64(F.lit(1), half, F.substr("line", F.lit(1), half)))
        keys["tail" + name] = F.when(when, F.xxhash64(F.lit(2), half, F.substr("line", length - half + 1)))
    hashed = lines.select("id", "version", "pos", F.xxhash64("line").alias("h1"),
                          F.xxhash64(F.lit(7), "line").alias("h2"), *(k.alias(n) for n, k in keys.items()))
    firsts = [F.any_value(n).alias(n) for n in keys]
    # Two steps keep both aggregations in hash form: the first line in each document, then the first document.
    in_document = hashed.groupBy("h1", "h2", "id", "version").agg(F.min("pos").alias("pos"), *firsts)
    return (in_document.groupBy("h1", "h2")
            .agg(F.min("id").alias("id"), F.min_by("version", "id").alias("version"), F.min_by("pos", "id").alias("pos"), *firsts))


def _variants(lines: DataFrame) -> DataFrame:
    """Hashed keys of lines as they are and with one character deleted, wherever two lines can have one in common.

    A line is cut into stretches of about the square root of its length. Lines
    one edit apart are equal outside the stretch that holds the edit, so first
    only that outside is hashed, and characters are deleted just in stretches
    whose outside two lines share. All keys of a line take time L * sqrt(L).
    """
    def stretches(length, kept_whole):
        # For a line kept whole, stretches lie as in its partner, which has one character more.
        cut = lines.withColumn("n", length.cast("int")).withColumn("w", F.ceil(F.sqrt(length)).cast("int"))
        cut = cut.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.col("w"))))
        inside = F.col("w") - (1 if kept_whole else 0)
        return cut.select("h1", "h2", F.xxhash64(F.col("n"), F.col("at"), F.substr("line", F.lit(1), F.col("at")),
                                                 F.lit("|"), F.substr("line", F.col("at") + inside + 1)).alias("outside"),
                          F.substr("line", F.col("at") + 1, inside).alias("inside"), F.lit(kept_whole).alias("whole"))

    length = F.char_length("line")
    cut = stretches(length + 1, True).union(stretches(length, False))
    shared = cut.groupBy("outside").agg(F.count("*").alias("n")).where("n > 1").select("outside")
    near = cut.join(shared, "outside").withColumn(
        "i", F.explode(F.when(F.col("whole"), F.array(F.lit(0))).otherwise(F.sequence(F.lit(1), F.char_length("inside")))))
    left = F.when(F.col("whole"), F.col("inside")).otherwise(
        F.concat(F.substr("inside", F.lit(1), F.col("i") - 1), F.substr("inside", F.col("i") + 1)))
    return near.select("h1", "h2", F.xxhash64("outside", left).alias("key"))


def _edited_copies(docs: DataFrame, firsts: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Lines (h1, h2) of which another line one edit apart comes earlier."""
    halves = (firsts.select("h1", "h2", "id", "version", "pos",
                            F.explode(F.array_compact(F.array("head", "tail", "head_less", "tail_less"))).alias("half")))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    near = stored(halves.join(shared, "half").select("h1", "h2", "id", "version", "pos").distinct(), "near-lines")
    by_document = near.groupBy("id", "version").agg(F.collect_list(F.struct("h1", "h2", "pos")).alias("found"))
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = stored(source.withColumn("version", F.xxhash64("text")).join(by_document, ["id", "version"])
                   .dropDuplicates(["id", "version"])
                   .select("id", F.split("text", "\n").alias("lines"), F.explode("found").alias("f"))
                   .select("id", "f.*", F.trim(F.col("lines")[F.col("f.pos")], F.lit(SPACES)).alias("line")), "near-line-texts")
    keys = _variants(texts).distinct()
    left, right = (keys.select("key", F.col("h1").alias(f"h1_{s}"), F.col("h2").alias(f"h2_{s}")) for s in "ab")
    pairs = left.join(right, "key").where("(h1_a, h2_a) < (h1_b, h2_b)").drop("key").distinct()
    for side in "ab":
        named = texts.select(*(F.col(c).alias(f"{c}_{side}") for c in ("h1", "h2", "id", "pos", "line")))
        pairs = pairs.join(named, [f"h1_{side}", f"h2_{side}"])
    later = F.when(F.expr("(id_a, pos_a, h1_a) > (id_b, pos_b, h1_b)"), F.struct(F.col("h1_a").alias("h1"), F.col("h2_a").alias("h2")))
    later = later.otherwise(F.struct(F.col("h1_b").alias("h1"), F.col("h2_b").alias("h2")))
    return pairs.where(F.levenshtein("line_a", "line_b", 1) >= 0).select(later.alias("l")).select("l.*").distinct()


def dedup_lines(docs: DataFrame, min_edit_chars: int = 20,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every line removed from its text that an earlier line repeats.

    Earlier means a smaller id, then a smaller position. Lines are compared
    without white space at their ends. A line goes if it equals an earlier one,
    or if it has at least ``min_edit_chars`` characters and one inserted,
    deleted or changed character turns it into an earlier such line (which may
    itself go, for a still earlier one). Blank lines stay, but a text that
    keeps no other line becomes empty.

    All columns stay; ``n_lines`` and ``n_removed`` count non-blank lines. Null
    texts and rows with a null id stay as they are, with zero counts. Equal
    rows with one id are one document, of which each row keeps the same lines.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    firsts = stored(_first_lines(_lines(docs, id_column, text_column), min_edit_chars), "first-lines")
    edited = _edited_copies(docs, firsts, id_column, text_column)
    keeps = (firsts.join(edited, ["h1", "h2"], "left_anti")
             .groupBy(F.col("id").alias("_id"), F.col("version").alias("_version")).agg(F.collect_list("pos").alias("_kept")))
    joined = docs.select(*columns).join(keeps, (F.col(id_column) == F.col("_id")) & (F.xxhash64(text_column) == F.col("_version")), "left")
    lines = F.split(text_column, "\n")
    blank = F.filter(F.transform(lines, lambda line, i: F.when(F.trim(line, F.lit(SPACES)) == "", i)), lambda i: i.isNotNull())
    joined = (joined.withColumn("_lines", lines).withColumn("_blank", blank)
              .withColumn("_at", F.array_sort(F.concat("_kept", "_blank"))))
    text = (F.when(F.col(id_column).isNull() | F.col(text_column).isNull(), F.col(text_column))
            .when(F.col("_kept").isNotNull(), F.array_join(F.transform("_at", lambda i: F.col("_lines")[i]), "\n"))
            .when(F.size("_lines") == F.size("_blank"), F.col(text_column)).otherwise(F.lit("")))
    counted = F.col(id_column).isNotNull() & F.col(text_column).isNotNull()
    total = F.when(counted, F.size("_lines") - F.size("_blank")).otherwise(0)
    kept = F.when(counted, F.coalesce(F.array_size("_kept"), F.lit(0))).otherwise(0)
    return joined.select(*(text.alias(c) if c == text_column else F.col(c) for c in columns),
                         total.cast("long").alias("n_lines"), (total - kept).cast("long").alias("n_removed"))
