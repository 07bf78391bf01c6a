"""Decide which files of an ordered historical-load run are loaded or refused.

A run is a list of entries (one file each) applied in ``seq`` order. An entry
is refused when a static check failed, when its cleaned rows hold a NULL id,
an id twice or a name over 255 characters, when one of its ids was loaded by
an earlier entry of the same table, or when a hire references a department
or job id that no earlier loaded entry provides. Everything else is loaded.

Running the entries one after another would need one Spark job per file.
Here the decisions are found set-wise: each round looks, for every open
entry, at the earliest loaded and earliest still-possible entry sharing each
of its ids or providing each of its references. The earliest open entry is
always settled, so rounds end; in practice a few rounds settle all entries,
since only files that actually share ids or references wait for each other.
Only the entry table (one row per file) is iterated; the cleaned rows are
reduced in one pass to narrow key sets (own ids and parent references per
entry, 64 neighbouring ids in one row of bits), which is all that is kept of
them. Ids are spelled out only where several entries may share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.session import checkpoint_root
from staffline.tables import MAX_NAME

LOADED, REFUSED, PENDING = "loaded", "refused", "pending"
DIMENSIONS = ("departments", "jobs")
#: What the key sets of an entry hold: the ids of its own rows, then those of the parents that its hires name.
KEY_SETS = (("id", "departments"), ("id", "jobs"), ("id", "hired_employees"), ("ref", "departments"), ("ref", "jobs"))


def id_block(key: Column) -> Column:
    """The number of the block of 64 neighbouring ids that holds ``key``."""
    return F.shiftright(key, 6).alias("block")


def id_bits(key: str) -> Column:
    """The ids of one block as a set of bits."""
    return F.bit_or(F.expr(f"shiftleft(1L, int({key} & 63))")).alias("bits")


def _ids_of(blocks: DataFrame) -> DataFrame:
    """One row per ``id`` for rows of ``block`` and ``bits``."""
    places = "filter(sequence(0, 63), place -> getbit(bits, place) = 1)"
    return blocks.withColumn("id", F.expr(f"explode(transform({places}, place -> block * 64 + place))")).drop("block", "bits")


def key_sets(rows: DataFrame) -> DataFrame:
    """One pass over the cleaned rows: per (seq, table_name, kind, block) its keys, rows and longest name.

    ``kind`` is ``id`` for a row's own id (NULL kept) and ``ref`` for a hire's
    department or job reference (``table_name`` is then the parent table).
    Each row is expanded once with ``explode``, so the source is scanned once,
    and grouped by numbers only, which takes less memory than names.
    """
    hire = F.col("table_name") == "hired_employees"
    own = F.when(hire, 2).when(F.col("table_name") == "jobs", 1).otherwise(0)
    entries = F.array(
        F.struct(own.alias("place"), F.col("id").alias("key"), F.length("name").alias("len")),
        *[
            F.struct(F.lit(place).alias("place"), F.when(hire, F.col(reference).cast("bigint")).alias("key"), F.lit(None).cast("int").alias("len"))
            for place, reference in ((3, "department_id"), (4, "job_id"))
        ],
    )
    exploded = rows.select("seq", F.explode(entries).alias("k")).filter((F.col("k.place") < 3) | F.col("k.key").isNotNull())
    grouped = exploded.groupBy("seq", F.col("k.place").alias("place"), id_block(F.col("k.key"))).agg(
        id_bits("k.key"), F.count(F.lit(1)).alias("n"), F.max("k.len").alias("maxlen")
    )
    named = [F.array(*map(F.lit, names))[F.col("place")].alias(column) for column, names in zip(("kind", "table_name"), zip(*KEY_SETS))]
    return grouped.select("seq", *named, "block", "bits", "n", "maxlen")


def self_checks(keys: DataFrame) -> DataFrame:
    """Per entry: the first problem of its own rows (NULL id, repeated id, long name), and how many it has."""
    own = keys.filter(F.col("kind") == "id")
    per_entry = own.groupBy("seq").agg(
        F.max(F.col("block").isNull().cast("int")).alias("null_id"),
        F.max((F.col("block").isNotNull() & (F.col("n") > F.bit_count("bits"))).cast("int")).alias("rep"),
        F.max("maxlen").alias("maxlen"),
        F.sum("n").alias("rows"),
    )
    problem = (
        F.when(F.col("null_id") == 1, F.lit("a kept row has a NULL id"))
        .when(F.col("rep") == 1, F.lit("an id is repeated in the file"))
        .when(F.col("maxlen") > MAX_NAME, F.lit("a name is longer than 255 characters"))
    )
    return per_entry.select("seq", problem.alias("self_problem"), "rows")


def resolve(
    entries: DataFrame,
    rows: DataFrame,
    preloaded: dict[str, DataFrame] | None = None,
    loaded_files: DataFrame | None = None,
) -> DataFrame:
    """Status and message of every entry, and the number of its cleaned ``rows``.

    ``entries``: seq, table_name, file, ok (static checks passed), message.
    ``rows``: seq, table_name, id, name, department_id, job_id - the cleaned
    rows of every entry with ok. ``preloaded``: ids already in each target
    table before the run (column ``id``), ``loaded_files``: the files that
    brought them (table_name, file). A file is loaded once, even if cleaning
    leaves no row of it.
    """
    spark = entries.sparkSession
    checkpoint_root(spark)
    preloaded = preloaded or {}
    keysets = key_sets(rows).checkpoint()

    state = (
        entries.join(self_checks(keysets), "seq", "left")
        .select(
            "seq",
            "table_name",
            F.when(~F.col("ok"), F.col("message"))
            .otherwise(F.col("self_problem"))
            .alias("message"),
            F.coalesce("rows", F.lit(0)).alias("rows"),
        )
        .withColumn("status", F.when(F.col("message").isNotNull(), F.lit(REFUSED)).otherwise(F.lit(PENDING)))
        .checkpoint()
    )

    open_seqs = state.filter(F.col("status") == PENDING).select("seq")
    own = keysets.filter(F.col("kind") == "id").join(open_seqs, "seq", "left_semi")
    blocks = own.select("table_name", "block", "bits", "seq")
    for table, df in preloaded.items():
        before = df.select(F.col("id").cast("bigint").alias("id")).filter("id IS NOT NULL").groupBy(id_block(F.col("id"))).agg(id_bits("id"))
        blocks = blocks.unionByName(before.select(F.lit(table).alias("table_name"), "block", "bits", F.lit(0).cast("bigint").alias("seq")))
    held = blocks.groupBy("table_name", "block").agg(F.sum(F.bit_count("bits")).alias("n"), F.bit_count(F.bit_or("bits")).alias("different"))
    keys = _ids_of(blocks.join(held.filter("n > different").select("table_name", "block"), ["table_name", "block"], "left_semi"))
    files = entries.join(open_seqs, "seq", "left_semi").select("table_name", "file", "seq")
    if loaded_files is not None:
        files = files.unionByName(loaded_files.select("table_name", "file", F.lit(0).cast("bigint").alias("seq")))
    keys = keys.unionByName(files.select(F.concat(F.lit("files of "), "table_name").alias("table_name"), F.xxhash64("file").alias("id"), "seq"))
    shared = keys.groupBy("table_name", "id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    ids = keys.join(shared.select("table_name", "id"), ["table_name", "id"], "left_semi").checkpoint()

    refs = (
        _ids_of(keysets.filter(F.col("kind") == "ref"))
        .join(open_seqs, "seq", "left_semi")
        .select("seq", F.col("table_name").alias("ptable"), F.col("id").alias("pid"))
    )
    all_provs = _ids_of(own.filter(F.col("table_name").isin(*DIMENSIONS))).select(
        F.col("table_name").alias("ptable"), F.col("id").alias("pid"), "seq"
    )
    for table in DIMENSIONS:
        if table in preloaded:
            all_provs = all_provs.unionByName(
                preloaded[table].select(F.lit(table).alias("ptable"), F.col("id").cast("bigint").alias("pid"), F.lit(0).cast("bigint").alias("seq"))
            )
    provs = all_provs.join(refs.select("ptable", "pid").distinct(), ["ptable", "pid"], "left_semi").checkpoint()
    refs = refs.checkpoint()

    loaded_seq = F.when(F.col("status") == LOADED, F.col("seq"))
    active_seq = F.when(F.col("status") != REFUSED, F.col("seq"))
    zero = spark.createDataFrame([(0, LOADED)], "seq bigint, status string")

    while state.filter(F.col("status") == PENDING).limit(1).count() > 0:
        st = state.select("seq", "status").unionByName(zero)
        by_id = ids.join(st, "seq").groupBy("table_name", "id").agg(
            F.min(loaded_seq).alias("ml"), F.min(active_seq).alias("ma")
        )
        conf = ids.join(by_id, ["table_name", "id"]).groupBy("seq").agg(
            F.max(F.coalesce(F.col("ml") < F.col("seq"), F.lit(False)).cast("int")).alias("conflict"),
            F.max(F.coalesce(F.col("ma") < F.col("seq"), F.lit(False)).cast("int")).alias("blocked"),
        )
        by_parent = provs.join(st, "seq").groupBy("ptable", "pid").agg(
            F.min(loaded_seq).alias("pl"), F.min(active_seq).alias("pa")
        )
        satisfied = F.coalesce(F.col("pl") < F.col("seq"), F.lit(False))
        dead = F.col("pa").isNull() | (F.col("pa") >= F.col("seq"))
        ref = refs.join(by_parent, ["ptable", "pid"], "left").groupBy("seq").agg(
            F.max(dead.cast("int")).alias("dead"),
            F.max((~satisfied & ~dead).cast("int")).alias("waiting"),
        )
        pending = F.col("status") == PENDING
        conflict = F.coalesce(F.col("conflict"), F.lit(0)) == 1
        blocked = F.coalesce(F.col("blocked"), F.lit(0)) == 1
        dead_ref = F.coalesce(F.col("dead"), F.lit(0)) == 1
        waiting = F.coalesce(F.col("waiting"), F.lit(0)) == 1
        state = (
            state.join(conf, "seq", "left")
            .join(ref, "seq", "left")
            .select(
                "seq",
                "table_name",
                F.when(pending & conflict, F.lit("the file or one of its ids is already loaded"))
                .when(pending & dead_ref, F.lit("a referenced department or job is not loaded"))
                .otherwise(F.col("message"))
                .alias("message"),
                "rows",
                F.when(~pending, F.col("status"))
                .when(conflict | dead_ref, F.lit(REFUSED))
                .when(~blocked & ~waiting, F.lit(LOADED))
                .otherwise(F.lit(PENDING))
                .alias("status"),
            )
            .checkpoint()
        )
    return state
