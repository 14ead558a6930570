"""Read one large CSV file in parallel, although its quoted fields may hold line breaks.

Spark cuts the file into byte ranges and each into lines.  A line break ends a
record if an even number of quotes comes before it.  One pass counts the quotes
of each range, so every range knows whether it starts within a quoted field.
The next pass puts the lines of each record together.  Only records that run
over the end of a range are joined across tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablerank.sources.worker import ship_by_value

ship_by_value(sys.modules[__name__])

RECORDS = "block long, place int, first boolean, record string"
#: Places of the records in a range: the end of an earlier one, a whole one, and one that goes on in the next range.
END, WHOLE, START = 0, 1, 2


def _lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def _join(lines: pa.Array, starts: list[int]) -> pa.Array:
    """The lines from each start to the next, joined by line breaks."""
    lists = pa.ListArray.from_arrays(pa.array([*starts, len(lines)], pa.int32()), lines)
    return pc.binary_join(lists, "\n")


def records(spark: SparkSession, path: str) -> DataFrame:
    """``record``, the text of each record of the file, and ``first``, true for the one at its start.

    Quotes must come in pairs within a record, as RFC 4180 has it.
    """
    lines = _lines(spark, path)
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    counts = lines.groupBy("block").agg((F.sum(quotes) % 2).alias("odd")).orderBy("block").collect()  # a row per range
    within, open_quote = {}, False
    for block, odd in counts:
        within[block] = open_quote
        open_quote ^= bool(odd)

    def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, waiting, quoted, place, begun = None, [], False, WHOLE, False

        def rows(texts: pa.Array, place: int) -> pa.RecordBatch:
            nonlocal begun
            first = [block == 0 and not begun] + [False] * (len(texts) - 1)
            begun = True
            columns = [pa.array([block] * len(texts)), pa.array([place] * len(texts), pa.int32()), pa.array(first), texts]
            return pa.RecordBatch.from_arrays(columns, ["block", "place", "first", "record"])

        def unfinished() -> pa.RecordBatch:
            return rows(pa.array(["\n".join(waiting)], pa.string()), START if place == WHOLE else END)

        for batch in batches:
            for part in _blocks(batch):
                if part.column("block")[0].as_py() != block:
                    if waiting:
                        yield unfinished()
                    block, waiting = part.column("block")[0].as_py(), []
                    quoted = within[block]
                    place = END if quoted else WHOLE
                lines = part.column("line")
                # Quotes up to the end of each line, from the start of the range.
                odd = pc.bit_wise_and(pc.add(pc.cumulative_sum(pc.count_substring(lines, '"')), int(quoted)), 1).to_numpy()
                ends = (odd == 0).nonzero()[0].tolist()
                quoted = bool(odd[-1])
                if not ends:
                    waiting.extend(lines.to_pylist())
                    continue
                first = ends[0] + 1
                waiting.extend(lines[:first].to_pylist())
                yield rows(pa.array(["\n".join(waiting)], pa.string()), place)
                place = WHOLE
                last = ends[-1] + 1
                waiting = lines[last:].to_pylist()
                if last > first:
                    yield rows(_join(lines[first:last], [0, *(e + 1 - first for e in ends[1:-1])]), WHOLE)
        if waiting:
            yield unfinished()

    found = lines.mapInArrow(assemble, RECORDS)
    # At most two parts for each range, so one task can put them in order.
    number = F.sum((F.col("place") == START).cast("int")).over(Window.orderBy("block", "place"))
    split = (
        found.filter(F.col("place") != WHOLE)
        .withColumn("number", number)
        .groupBy("number")
        .agg(F.sort_array(F.collect_list(F.struct("block", "place", "record"))).alias("parts"), F.max("first").alias("first"))
        .select("first", F.array_join("parts.record", "\n").alias("record"))
    )
    whole = found.filter(F.col("place") == WHOLE).select("first", "record")
    return whole.union(split).withColumn("record", F.regexp_replace("record", r"\r$", "")).filter("record != ''")


def read_csv(spark: SparkSession, path: str, columns: list[str], options: dict[str, str]) -> DataFrame:
    """The records below the file's header as text columns named ``columns``."""
    schema = ", ".join("`{}` string".format(c.replace("`", "``")) for c in columns)
    parsed = records(spark, path).filter(~F.col("first")).select(F.from_csv("record", schema, options).alias("r"))
    return parsed.select("r.*")


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch cut where the range changes."""
    start = 0
    for end in pc.run_end_encode(batch.column("block")).run_ends.to_pylist() if batch.num_rows else ():
        yield batch.slice(start, end - start)
        start = end
