"""Connected components over buckets of candidates, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutwise.session import checkpoint_dir, new_work_dir


def stored(table: DataFrame) -> DataFrame:
    """The table as compressed files in the shared work folder, several times smaller than a checkpoint."""
    folder = new_work_dir(table.sparkSession, "links")
    table.write.option("compression", "zstd").parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in the edges (a, b); a component is named by its smallest id.

    Alternates two steps until nothing changes: every id's larger neighbours, then its
    smaller ones, are tied to the smallest id around it. Both are a minimum per id and a
    join, so an id with very many neighbours is combined early and can be split.
    """
    checkpoint_dir(edges.sparkSession)
    now = edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi <> lo").distinct().checkpoint()
    state = None
    while True:
        around = now.select(F.col("lo").alias("id"), F.least("lo", "hi").alias("m")).unionByName(
            now.select(F.col("hi").alias("id"), F.col("lo").alias("m")))
        least = around.groupBy("id").agg(F.min("m").alias("m"))
        larger = now.join(least, now["lo"] == least["id"]).select("hi", F.col("m").alias("lo")).distinct()
        least = larger.groupBy(F.col("hi").alias("id")).agg(F.min("lo").alias("m"))
        both = larger.join(least, larger["hi"] == least["id"])
        now = (
            both.select("hi", F.col("m").alias("lo"))
            .unionByName(both.where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
            .distinct().checkpoint()
        )
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    tied = now.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    return tied.unionByName(now.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct())


def link_buckets(members: DataFrame, near: Callable[[Column, Column], Column] | None = None,
                 verify: Callable[[DataFrame], DataFrame] | None = None,
                 finer: Callable[[DataFrame], DataFrame] | None = None,
                 side: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Components of the ids that share a bucket and are alike.

    ``members`` has one row (key, id) for each bucket of an id. Pairs are tested by
    ``near`` on the two ids, and by ``verify``, which filters pairs (a, b). A bucket of two
    is one pair, found while counting; most buckets that ids share by chance end there.
    In larger ones, every member is first tested against the smallest id. Only ids
    that this leaves outside that id's component are then tested against the members of
    other components. So no link between components is missed, and a large bucket of
    like members does not cost all its pairs.

    Many unlike ids in a bucket would still cost all their pairs. ``finer`` splits them: it
    gets rows with the columns key and id and repeats each for every finer key of its id, in
    a new column ``finer``. Alike ids of a bucket must have one of these keys in common.
    ``side`` tells from key and id whom an id has to meet in a bucket: those of side 0 only
    meet side 1 and the reverse, those of side 2 each other. Alike ids must meet in some bucket.
    """
    test = near or (lambda a, b: F.lit(True))
    check = verify or (lambda pairs: pairs)
    ends = members.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"))
    shared = stored(ends.where((F.col("first") != F.col("last")) & ((F.col("n") > 2) | test(F.col("first"), F.col("last")))))
    held = stored(members.join(shared.where("n > 2").select("key", "first"), "key").where("id <> first"))
    stars = shared.where("n = 2").select(F.col("last").alias("a"), F.col("first").alias("b")).unionByName(
        held.where(test(F.col("id"), F.col("first"))).select(F.col("id").alias("a"), F.col("first").alias("b")))
    links = check(stars.distinct()).checkpoint()
    parts = connected_components(links)
    named = (
        held.join(parts.withColumnRenamed("component", "part"), "id", "left")
        .join(parts.select(F.col("id").alias("first"), F.col("component").alias("first_part")), "first", "left")
        .select("key", "id", F.coalesce("part", "id").alias("part"), F.coalesce("first_part", "first").alias("first_part"))
    )
    of_side = side(F.col("key"), F.col("id")) if side else F.lit(2)
    named = stored(named.withColumn("side", of_side))
    split = finer or (lambda rows: rows.withColumn("finer", F.lit(0)))
    facing = F.when(F.col("side") == 2, 2).otherwise(1 - F.col("side"))
    strangers = named.where("part <> first_part").withColumn("facing", facing)
    mixed = named.join(strangers.select("key", F.col("facing").alias("side")).distinct(), ["key", "side"], "left_semi")
    seeking = strangers.join(mixed.select("key", F.col("side").alias("facing")).distinct(), ["key", "facing"], "left_semi")
    apart = split(seeking).select("key", "finer", "facing", F.col("id").alias("a"), F.col("part").alias("part_a"))
    rest = split(mixed).select(
        "key", "finer", "side", F.col("id").alias("b"), F.col("part").alias("part_b"), (F.col("part") == F.col("first_part")).alias("settled"))
    pairs = apart.join(
        rest, (apart["key"] == rest["key"]) & (apart["finer"] == rest["finer"]) & (F.col("facing") == F.col("side"))
        & (F.col("part_a") != F.col("part_b")) & (F.col("settled") | (F.col("a") < F.col("b"))) & test(F.col("a"), F.col("b")))
    more = check(pairs.select("a", "b").distinct()).checkpoint()
    return connected_components(links.unionByName(more)) if more.take(1) else parts
