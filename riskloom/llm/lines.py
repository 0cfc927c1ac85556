"""Removal of repeated lines across a whole corpus, with up to one word edited.

The earliest line stays, by doc_id and line number.  A later line goes if an earlier one has
the same words, or if one substituted, inserted or deleted word turns one into the other and
both are long enough for that to be a small change.

Two lines one edit apart agree when the word at the edit is deleted from both, or the surplus
word from the longer one.  Hashes of such deletion variants are compared for equality.  Since
one half of the lines must agree in full, only lines that share a half with another line emit
variants, and only for the other half.  Every match is then checked word by word.

All steps are DataFrame operations.  Minima over equal hashes replace pairs of lines, so a
line that occurs in a third of all documents costs no more than its occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.components import stored
from riskloom.session import table_path

MIN_EDITED_WORDS = 10


def normal(line: Column) -> Column:
    """A line in lower case, with one space between its words and none around them."""
    return F.trim(F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether at most one substituted, inserted or deleted word turns one array into the other."""
    short, long = F.when(F.size(a) <= F.size(b), a).otherwise(b), F.when(F.size(a) <= F.size(b), b).otherwise(a)
    at = F.array_position(F.zip_with(short, long, lambda x, y: F.coalesce(x == y, F.lit(False))), False).cast("int")
    rest = lambda words, start: F.slice(words, start, F.size(long) + 1)
    return (at == 0) | (
        (F.size(short) == F.size(long)) & (rest(short, at + 1) == rest(long, at + 1))
    ) | ((F.size(short) + 1 == F.size(long)) & (rest(short, at) == rest(long, at + 1)))


def _halves(line: Column, count: Column) -> Column:
    """Hashes of the halves that a line can share with one that is one edit away.

    Two lines of which the shorter has n words agree in the first n // 2 words or in the
    last n - n // 2.  In order: both for n words, then both for n - 1.
    """
    def half(length: Column, head: bool) -> Column:
        size = F.floor(length / 2).cast("int")
        words = F.call_function("substring_index", line, F.lit(" "), size if head else size - length)
        return F.xxhash64(F.lit(head), length, words)

    halves = [half(n, head) for n in (count, count - 1) for head in (True, False)]
    return F.when(count > MIN_EDITED_WORDS, F.array(*halves)).when(count == MIN_EDITED_WORDS, F.array(*halves[:2]))


def _edited(docs: DataFrame, first: DataFrame) -> DataFrame:
    """Lines of ``first`` that are one edit away from an earlier one: doc_id and line_no."""
    sharing = Window.partitionBy("half")
    length = F.col("count") - F.col("longer").cast("int")
    middle = F.floor(length / 2).cast("int")
    marks = (first.select("at", "count", F.posexplode("halves").alias("place", "half"))
             .withColumn("longer", F.col("place") >= 2)
             .withColumn("equal", F.count_if(~F.col("longer")).over(sharing))
             .withColumn("more", F.count_if("longer").over(sharing))
             .filter("if(longer, equal > 0, equal > 1 or more > 0)")
             # The words outside the shared half, where the edit must be.
             .withColumn("start", F.when(F.col("place") % 2 == 0, middle + 1).otherwise(1))
             .withColumn("size", F.when(F.col("place") % 2 == 0, F.col("count") - middle)
                         .otherwise(F.col("count") - length + middle))
             .select("at.doc_id", F.struct("at.line_no", "half", "longer", "start", "size", (F.col("equal") > 1).alias("same"),
                                           (F.col("more") > 0).alias("other")).alias("mark")))
    marked = docs.join(marks.groupBy("doc_id").agg(F.collect_list("mark").alias("marks")), "doc_id")
    lines = (marked.select("doc_id", "marks", F.split("text", "\n").alias("lines"))
             .select("doc_id", "lines", F.explode("marks").alias("mark"))
             .select("doc_id", "mark.*", F.split(normal(F.get("lines", F.col("mark.line_no"))), " ").alias("words"))
             .withColumn("part", F.slice("words", F.col("start"), F.col("size"))))

    # Equal lengths meet without the word at the same place; a whole part meets longer ones without a word.
    def without(role: str, place) -> Column:
        return F.transform(F.sequence(F.lit(1), F.col("size")), lambda i: F.struct(
            F.xxhash64("half", place(i), F.slice("part", 1, i - 1), F.slice("part", i + 1, F.col("size"))).alias("variant"),
            F.lit(role).alias("role")))

    none = F.array().cast("array<struct<variant:bigint,role:string>>")
    whole = F.array(F.struct(F.xxhash64("half", F.lit(0), "part").alias("variant"), F.lit("w").alias("role")))
    variants = F.when(F.col("longer"), without("d", lambda i: F.lit(0))).otherwise(F.concat(
        F.when(F.col("same"), without("s", lambda i: i)).otherwise(none), F.when(F.col("other"), whole).otherwise(none)))
    emitted = lines.select(F.struct("doc_id", "line_no").alias("at"), F.explode(variants).alias("v")).select("at", "v.*")

    bucket = Window.partitionBy("variant")
    least = lambda role: F.min(F.when(F.col("role") == role, F.col("at"))).over(bucket)
    pairs = (emitted.withColumn("earlier", F.when(F.col("role") == "s", least("s"))
                                .when(F.col("role") == "w", least("d")).otherwise(least("w")))
             .filter("earlier < at").select("at", "earlier").distinct())

    # Fetch the earlier lines' words, then the later lines', and compare them.
    wanted = pairs.groupBy(F.col("earlier.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("earlier.line_no", "at")).alias("pairs"))
    texts = (docs.join(wanted, "doc_id").select("pairs", F.split("text", "\n").alias("lines"))
             .select("lines", F.explode("pairs").alias("pair"))
             .select("pair.at.*", F.get("lines", F.col("pair.line_no")).alias("earlier_line")))
    checks = texts.groupBy("doc_id").agg(F.collect_list(F.struct("line_no", "earlier_line")).alias("checks"))
    return (docs.join(checks, "doc_id").select("doc_id", "checks", F.split("text", "\n").alias("lines"))
            .select("doc_id", "lines", F.explode("checks").alias("check"))
            .select("doc_id", "check.line_no", F.split(normal(F.get("lines", F.col("check.line_no"))), " ").alias("a"),
                    F.split(normal(F.col("check.earlier_line")), " ").alias("b"))
            .filter(one_edit_apart(F.col("a"), F.col("b"))).select("doc_id", "line_no").distinct())


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without the lines that repeat an earlier line of the corpus.

    All rows and columns stay; only ``text`` changes, and n_chars with it if there is one.
    Lines without words stay, null texts stay null, and a text of which every line repeats
    becomes empty.  Rows that share a doc_id and line are one line and stay together.  Rows
    without a doc_id pass unchanged.
    """
    named = docs.filter("doc_id is not null")
    # Dealt out by doc_id once, for every join with the texts and for the window below.
    texts = named.select("doc_id", "text").repartition("doc_id")
    lines = named.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).select(
        F.struct("doc_id", "line_no").alias("at"), normal(F.col("line")).alias("line"))
    spaces = F.length("line") - F.length(F.replace("line", F.lit(" ")))
    counted = lines.withColumn("count", F.when(F.col("line") == "", 0).otherwise(spaces + 1))
    # Lines without words are told apart by their place, so that all of them stay.
    own = F.when(F.col("count") == 0, F.col("at"))
    hashed = counted.select("at", "count", F.xxhash64("line", own).alias("same"), F.xxhash64(F.lit(1), "line", own).alias("same_too"),
                            _halves(F.col("line"), F.col("count")).alias("halves"))
    first = stored(hashed.groupBy("same", "same_too").agg(
        F.min("at").alias("at"), F.first("count").alias("count"), F.first("halves").alias("halves")), "lines")
    gone = _edited(texts, first)
    kept = (first.select("at.*").join(gone, ["doc_id", "line_no"], "left_anti").groupBy("doc_id")
            .agg(F.array_sort(F.collect_set("line_no")).alias("__kept")))
    # The other columns come back by doc_id and, should it repeat, by text and place among equal rows.
    split = (texts.withColumn("__place", F.row_number().over(Window.partitionBy("doc_id", "text").orderBy("text")))
             .withColumn("__own", F.xxhash64("text"))
             .join(kept, "doc_id", "left").select("*", F.split("text", "\n").alias("__lines")))
    left = F.transform(F.coalesce("__kept", F.array().cast("array<int>")), lambda i: F.get("__lines", i))
    text = F.when(F.size("__lines") != F.coalesce(F.size("__kept"), F.lit(0)), F.array_join(left, "\n")).otherwise(F.col("text"))
    new = split.select("doc_id", text.alias("text"), "__place", "__own")
    others = (named.withColumn("__hash", F.xxhash64("text")).drop("text").repartition("doc_id")
              .withColumn("__other", F.row_number().over(Window.partitionBy("doc_id", "__hash").orderBy("__hash"))))
    out = others.join(new, "doc_id").filter("__place - __other = 0 and __own - __hash = 0")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns).unionByName(docs.filter("doc_id is null"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents of the corpus, each without the lines that repeat an earlier one."""
    return drop_repeated_lines(spark.read.parquet(table_path(sf_dir, "documents")))
