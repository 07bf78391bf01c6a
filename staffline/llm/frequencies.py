"""Word frequencies of a corpus in a table of fixed size.

Every word falls into one of ``SIZE`` cells by its hash, and a cell counts all
its words. The table stays equally small for any corpus, so it can be used
inside an expression, where a table of all words could not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 1 << 16


def cell(word_hash: Column) -> Column:
    """The cell of a word with this 64-bit hash."""
    return F.pmod(word_hash, F.lit(SIZE)).cast("int")


def cell_counts(words: DataFrame, column: str) -> DataFrame:
    """The counts (``cell``, ``n``) over a column of word arrays; empty cells are left out."""
    # explode would add a filter on the array's size and so build every array twice.
    each = words.select(F.explode_outer(column).alias("word")).filter("word IS NOT NULL")
    return each.groupBy(cell(F.xxhash64("word")).alias("cell")).agg(F.count("*").alias("n"))


def dense(cells: DataFrame, column: str) -> Column:
    """A constant array with the whole number that ``column`` has for every cell, 0 where there is none."""
    values = [0] * SIZE
    for row in cells.select("cell", F.col(column).cast("long")).collect():
        values[row[0]] = row[1]
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")
