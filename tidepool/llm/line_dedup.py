"""Delete passages of whole lines that an earlier document, or place, already has.

A long run repeats an earlier place exactly if all short runs in it do, so only the
shortest runs with enough words are compared: the one that starts at each line and the
one that ends there.  Runs are named by prefix doubling: the 2^k lines from each line on
have one name at step k, which the next step makes of the names of two neighbouring
halves.  Two such names that overlap cover a run of any length.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.storage import stored


def document_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line (from 0), its name and its number of words."""
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "text"))
            .select("doc_id", "line", F.xxhash64("text").alias("name"), words.alias("words")))


def shortest_runs(lines: DataFrame, min_words: int, starting: Column, ending: Column) -> DataFrame:
    """The shortest runs of ``min_words`` words or more from each line on and up to each line.

    ``lines`` has doc_id, line, and the words before it and until its end.  Returns
    doc_id, start, end (exclusive), ``starting`` of the first line and ``ending`` of the
    last.  No run is there twice.
    """
    document = Window.partitionBy("doc_id")
    down = document.orderBy("before").rangeBetween(Window.unboundedPreceding, min_words - 1)
    up = document.orderBy(F.desc("until")).rangeBetween(Window.unboundedPreceding, min_words - 1)
    first, last = F.struct("line", "before", starting.alias("names")), F.struct("line", "until", ending.alias("names"))
    ends = (lines.select("doc_id", "before", "until", first.alias("first"), last.alias("last"))
            .withColumn("lowest", F.max("last").over(down)).withColumn("highest", F.min("first").over(up)))
    from_here = F.when(F.col("lowest.until") - F.col("before") >= min_words, F.struct("first", F.col("lowest").alias("last")))
    # Without its last line, a run up to here has too few words if it is also the shortest from its first line on.
    up_to_here = F.when(F.col("before") - F.col("highest.before") >= min_words, F.struct(F.col("highest").alias("first"), "last"))
    return (ends.select("doc_id", F.explode(F.array_compact(F.array(from_here, up_to_here))).alias("run"))
            .select("doc_id", F.col("run.first.line").alias("start"), (F.col("run.last.line") + 1).alias("end"),
                    F.col("run.first.names").alias("starting"), F.col("run.last.names").alias("ending")))


def named_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """doc_id, start, end (exclusive) and name of the shortest runs; equal runs have equal names."""
    in_order = Window.partitionBy("doc_id").orderBy("line")
    lines = stored(lines, "lines").withColumn("until", F.sum("words").over(in_order))
    lines = lines.withColumn("before", F.col("until") - F.col("words"))
    nothing = F.lit(0)
    longest = shortest_runs(lines, min_words, nothing, nothing).agg(F.max(F.col("end") - F.col("start"))).first()[0] or 1
    names = ["name"]
    while 2 ** len(names) <= longest:
        half = F.lead(names[-1], 2 ** (len(names) - 1)).over(in_order)
        lines = lines.withColumn(f"name_{len(names)}", F.xxhash64(names[-1], half))
        names.append(f"name_{len(names)}")
    ending = F.array(*[F.lag(name, 2 ** k - 1).over(in_order) for k, name in enumerate(names)])
    lines = lines.withColumn("starting", F.array(*names)).withColumn("ending", ending)
    size = F.col("end") - F.col("start")
    step = F.length(F.bin(size)) - 1
    return shortest_runs(lines, min_words, F.col("starting"), F.col("ending")).select(
        "doc_id", "start", "end", F.xxhash64(size, F.get("starting", step), F.get("ending", step)).alias("name"))


def repeated_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """doc_id, start and end (exclusive) of line runs that repeat earlier places.

    ``lines`` is as ``document_lines`` gives it.  Of equal runs of ``min_words`` words or
    more, the earliest by doc_id and line stays.  Runs that overlap or touch are one.
    """
    runs = stored(named_runs(lines, min_words), "runs")
    place = F.struct("doc_id", "start")
    kept = runs.groupBy("name").agg(F.min(place).alias("kept"), F.count("*").alias("members")).where("members > 1")
    later = runs.join(kept.select("name", "kept"), "name").where(place != F.col("kept"))
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    above = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = later.select("doc_id", "start", "end", (F.col("start") > above).cast("int").alias("apart"))
    return (apart.withColumn("group", F.sum(F.coalesce("apart", F.lit(0))).over(in_order)).groupBy("doc_id", "group")
            .agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("group"))


def delete_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without the later copies of repeated runs of ``min_words`` words or more.

    Adds n_lines, the lines a text had, and deleted, how many of them are gone.  A run
    is one or more whole lines, within a document or across documents; lines are equal
    when every character is.  The copy in the smallest doc_id stays.  A text of which
    nothing is left is empty; a null text stays null and has no lines.  All other
    columns are kept.
    """
    runs = repeated_runs(document_lines(docs), min_words)
    spans = runs.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_runs"))
    lines = F.split("text", "\n", -1)
    # What stays lies between the end of one run and the start of the next.
    ends, starts = F.concat(F.array(F.lit(0)), "_runs.end"), F.concat("_runs.start", F.array(F.size(lines)))
    between = lambda all_lines: F.flatten(F.zip_with(ends, starts, lambda a, b: F.slice(all_lines, a + 1, b - a)))
    kept = F.transform(F.array(lines), between)[0]
    kept = F.when(F.col("_runs").isNull(), lines).otherwise(kept)
    cleaned = (docs.join(spans, "doc_id", "left").withColumn("_kept", kept)
               .withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)))
               .withColumn("deleted", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines) - F.size("_kept")))
               .withColumn("text", F.array_join("_kept", "\n")))
    return cleaned.select(*[f"`{c}`" for c in docs.columns], "n_lines", "deleted")
