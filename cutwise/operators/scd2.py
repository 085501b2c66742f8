"""Type 2 slowly changing history of transactions delivered as full extracts.

Each applied batch is a full extract: a transaction staged in it is live, one
missing from it has been deleted. Applying batch *n* at load time *t*:

* an id with no open version opens one at *t* (new, or a return after deletion);
* an open version whose ``row_hash`` differs is closed at *t* and a new one opens at *t*;
* an open version whose id is absent is closed at *t*;
* an equal hash changes nothing, so the version keeps its original lineage.

Two ways to compute the same history are provided:

``apply_cut``
    one incremental step: full outer join of the open versions with the cut.
``replay``
    all batches at once: one shuffle of the staged rows by transaction id, then
    ``lag``/``lead`` over the batch number find where versions start and end.

Both shuffle only on ``transaction_id``, an MD5 hash, so hot clients do not
skew them; every window group holds one transaction (at most one row per batch).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutwise.functions.cleaning import row_hash, transaction_id
from cutwise.sources.tables import HISTORY_COLUMNS, SEQUENCE_COLUMNS

BUSINESS = (
    "id_cliente",
    "movement_date",
    "product",
    "amount",
    "description",
    "fund",
    "type",
    "commercial_name",
)


def _by_batch() -> Window:
    return Window.partitionBy("transaction_id").orderBy("batch_no")


def _by_load() -> Window:
    """Versions in the order of the loads that opened them; load times may coincide."""
    return Window.partitionBy("transaction_id").orderBy("opened_seq")


def track_rows(cleaned: DataFrame, batches: DataFrame) -> DataFrame:
    """The staged row that counts for each transaction id of each applied batch, with ``batch_no``.

    ``cleaned`` holds cleaned rows with a client; ``batches`` is the (small,
    broadcast) table of applied batches. The rows are hash-partitioned once by
    ``transaction_id``: that single shuffle serves this deduplication (per id and
    batch, highest ``row_no``) and every later window over the id, which needs no
    further exchange or sort. What follows from a row's values or its batch, such as
    ``row_hash`` and the file's name, is added after the shuffle.
    """
    numbered = (
        cleaned.join(F.broadcast(batches.select("delivery_id", "batch_no")), "delivery_id")
        .select(transaction_id().alias("transaction_id"), "batch_no", "row_no", *BUSINESS)
        .repartition("transaction_id")
    )
    last_first = Window.partitionBy("transaction_id", "batch_no").orderBy(F.col("row_no").desc())
    last = numbered.withColumn("_rank", F.row_number().over(last_first)).where(F.col("_rank") == 1).drop("_rank")
    lineage = batches.select("batch_no", "delivery_id", "load_seq", "loaded_at", F.col("file_name").alias("source_file"))
    return last.withColumn("row_hash", row_hash()).join(F.broadcast(lineage), "batch_no")


def number_staged(tracked: DataFrame) -> DataFrame:
    """Attach to each tracked row its neighbours in the same transaction.

    ``tracked`` has one row per applied batch and transaction id, with
    ``batch_no``. Adds ``prev_no``, ``prev_hash``, ``next_no`` and ``next_hash``,
    all from one window over ``transaction_id``.
    """
    return tracked.select(
        "*",
        F.lag("batch_no").over(_by_batch()).alias("prev_no"),
        F.lag("row_hash").over(_by_batch()).alias("prev_hash"),
        F.lead("batch_no").over(_by_batch()).alias("next_no"),
        F.lead("row_hash").over(_by_batch()).alias("next_hash"),
    )


VALUES = ("amount", "description", "commercial_name")


def _version_values(numbered: DataFrame) -> DataFrame:
    """Add ``live`` and ``prev``: the values of the version open after the batch, and of the one before it.

    A version keeps the values it began with, even if a later batch writes them in
    another way that hashes alike.
    """
    so_far = _by_batch().rowsBetween(Window.unboundedPreceding, 0)
    began = F.when(_opens_version(F.col("prev_no"), F.col("prev_hash")), F.struct(*VALUES))
    live = numbered.withColumn("live", F.last(began, ignorenulls=True).over(so_far))
    return live.withColumn("prev", F.lag("live").over(_by_batch()))


def _opens_version(prev_no: Column, prev_hash: Column) -> Column:
    no = F.col("batch_no")
    return prev_no.isNull() | (prev_no != no - 1) | (prev_hash != F.col("row_hash"))


def _closes_version(next_no: Column, next_hash: Column) -> Column:
    no = F.col("batch_no")
    return next_no.isNull() | (next_no != no + 1) | (next_hash != F.col("row_hash"))


def replay(numbered: DataFrame, batches: DataFrame) -> DataFrame:
    """The whole version history from numbered staged rows, in one pass.

    A version begins at a batch where the id is staged and was absent from, or
    had another hash in, the previous batch; it ends at the first later batch
    that lacks the id or changes its hash. Only boundary rows survive the
    filter, so the second window reuses the first one's partitioning and order.
    ``opened_seq`` and ``closed_seq`` name the loads that opened and closed a version.
    """
    starts = _opens_version(F.col("prev_no"), F.col("prev_hash"))
    ends = _closes_version(F.col("next_no"), F.col("next_hash"))
    boundary = numbered.withColumn("_starts", starts).withColumn("_ends", ends).where(
        F.col("_starts") | F.col("_ends")
    )
    # After the filter a start that is not also an end is directly followed by its end.
    end_no = F.when(F.col("_ends"), F.col("batch_no")).otherwise(F.lead("batch_no").over(_by_batch()))
    versions = boundary.withColumn("_end_no", end_no).where("_starts")
    closing = batches.select(
        F.col("batch_no").alias("_close_no"), F.col("loaded_at").alias("valid_to"), F.col("load_seq").alias("closed_seq")
    )
    return (
        versions.join(F.broadcast(closing), F.col("_close_no") == F.col("_end_no") + 1, "left")
        .withColumn("valid_from", F.col("loaded_at"))
        .withColumnRenamed("load_seq", "opened_seq")
        .select(*HISTORY_COLUMNS, *SEQUENCE_COLUMNS)
    )


def transitions(numbered: DataFrame, batches: DataFrame) -> DataFrame:
    """Every transaction at every applied batch: new, corrected, deleted or unchanged.

    One row per id staged in the batch or open just before it (staged in the
    previous batch). ``returned`` marks a new version of an id that had an
    earlier, closed one. Carries the client, the values before a correction
    and the batch's ``delivery_id`` and ``batch_no``.
    """
    no = F.col("batch_no")
    change = (
        F.when(F.col("prev_no").isNull() | (F.col("prev_no") != no - 1), F.lit("new"))
        .when(F.col("prev_hash") != F.col("row_hash"), F.lit("corrected"))
        .otherwise(F.lit("unchanged"))
    )
    numbered = _version_values(numbered)
    staged = numbered.select(
        "delivery_id",
        "batch_no",
        "transaction_id",
        change.alias("change"),
        ((change == "new") & F.col("prev_no").isNotNull()).alias("returned"),
        "id_cliente",
        "movement_date",
        *[F.col(f"prev.{c}").alias(f"prev_{c}") for c in VALUES],
        "amount",
        "description",
        "commercial_name",
        "row_hash",
    )
    dropping = batches.select(
        F.col("batch_no").alias("_drop_no"), F.col("delivery_id").alias("_drop_delivery")
    )
    deleted = (
        numbered.where(F.col("next_no").isNull() | (F.col("next_no") != no + 1))
        .join(dropping, F.col("_drop_no") == no + 1)
        .select(
            F.col("_drop_delivery").alias("delivery_id"),
            F.col("_drop_no").alias("batch_no"),
            "transaction_id",
            F.lit("deleted").alias("change"),
            F.lit(False).alias("returned"),
            "id_cliente",
            "movement_date",
            *[F.col(f"live.{c}").alias(f"prev_{c}") for c in VALUES],
            F.lit(None).cast("decimal(18,2)").alias("amount"),
            F.lit(None).cast("string").alias("description"),
            F.lit(None).cast("string").alias("commercial_name"),
            F.lit(None).cast("string").alias("row_hash"),
        )
    )
    return staged.unionByName(deleted)


def apply_cut(open_versions: DataFrame, cut: DataFrame, loaded_at: Column, load_seq: int, keep: bool) -> DataFrame:
    """One incremental step: apply a staged cut to the open versions.

    ``open_versions`` has the history columns, with NULL ``valid_to``, and
    ``opened_seq``; ``cut`` has one staged row per transaction id. Returns the versions
    the step changed, with a ``part`` column: ``opened`` for new and corrected ones,
    ``closed`` for those it ended and, with ``keep``, ``kept`` for the untouched
    ones. Each key of the full outer join emits one or two rows through ``inline``.
    """
    o = open_versions.alias("o")
    c = cut.alias("c")
    joined = o.join(c, F.col("o.transaction_id") == F.col("c.transaction_id"), "full_outer")
    has_open = F.col("o.row_hash").isNotNull()
    has_cut = F.col("c.row_hash").isNotNull()
    same = has_open & has_cut & (F.col("o.row_hash") == F.col("c.row_hash"))
    now, no_time, no_seq = F.lit(load_seq), F.lit(None).cast("timestamp"), F.lit(None).cast("int")

    def version(side: str, valid_from: Column, valid_to: Column, opened: Column, closed: Column, part: str) -> Column:
        fields = [F.col(f"{side}.{name}").alias(name) for name in HISTORY_COLUMNS[:12]]
        return F.struct(
            *fields,
            valid_from.alias("valid_from"),
            valid_to.alias("valid_to"),
            opened.alias("opened_seq"),
            closed.alias("closed_seq"),
            F.lit(part).alias("part"),
        )

    since, opener = F.col("o.valid_from"), F.col("o.opened_seq")
    rows = [
        F.when(has_open & ~same, version("o", since, loaded_at, opener, now, "closed")),
        F.when(has_cut & ~same, version("c", loaded_at, no_time, now, no_seq, "opened")),
    ]
    if keep:
        rows.append(F.when(same, version("o", since, no_time, opener, no_seq, "kept")))
    return joined.select(F.inline(F.filter(F.array(*rows), lambda v: v.isNotNull())))


def _with_droppers(versions: DataFrame, taken: DataFrame) -> DataFrame:
    """The versions; those that end in a deletion with the load that dropped them, and when the id next opens one."""
    droppers = taken.select(
        F.col("load_seq").alias("_drop_seq"),
        F.col("file_name").alias("_drop_file"),
        F.col("delivery_id").alias("_drop_delivery"),
    )
    replaced = F.coalesce(F.col("_next_seq") == F.col("closed_seq"), F.lit(False))
    return (
        versions.withColumn("_next_seq", F.lead("opened_seq").over(_by_load()))
        .withColumn("_next_from", F.lead("valid_from").over(_by_load()))
        .join(F.broadcast(droppers), (F.col("_drop_seq") == F.col("closed_seq")) & ~replaced, "left")
    )


def tombstones(versions: DataFrame, taken: DataFrame) -> DataFrame:
    """One row per deletion: a version closed by a load that opened no other one of its id.

    Business columns come from the closed version; ``source_file`` and
    ``delivery_id`` are the dropping load's and ``valid_from`` its load time;
    ``valid_to`` is when the id next opens a version, else NULL.
    ``taken`` has one row per load (``load_seq, file_name, delivery_id``).
    """
    return _with_droppers(versions, taken).where(F.col("_drop_seq").isNotNull()).select(
        "transaction_id",
        *BUSINESS,
        F.col("_drop_file").alias("source_file"),
        F.col("_drop_delivery").alias("delivery_id"),
        F.col("valid_to").alias("valid_from"),
        F.col("_next_from").alias("valid_to"),
        F.lit(True).alias("is_deleted"),
    )


LABELLED_COLUMNS = (
    "transaction_id",
    *BUSINESS,
    "source_file",
    "delivery_id",
    "valid_from",
    "valid_to",
    "is_deleted",
    "event_type",
)


def label_by_transaction(versions: DataFrame, taken: DataFrame) -> DataFrame:
    """Versions and their tombstones (see ``tombstones``) labelled per transaction.

    The earliest row of an id is ``new``, a tombstone is ``deleted`` and every
    other row, returns included, is ``corrected``. A tombstone always follows
    a version of its id, so the earliest row is a version. Each version emits its
    own row and that of its deletion, if any, so the history is computed once.
    """
    first = F.row_number().over(_by_load()) == 1
    named = _with_droppers(versions.withColumn("_label", F.when(first, F.lit("new")).otherwise(F.lit("corrected"))), taken)

    def event(file: str, delivery: str, since: str, until: str, deleted: bool, label: Column) -> Column:
        return F.struct(
            F.col(file).alias("source_file"), F.col(delivery).alias("delivery_id"), F.col(since).alias("valid_from"),
            F.col(until).alias("valid_to"), F.lit(deleted).alias("is_deleted"), label.alias("event_type"))

    own = event("source_file", "delivery_id", "valid_from", "valid_to", False, F.col("_label"))
    deletion = event("_drop_file", "_drop_delivery", "valid_to", "_next_from", True, F.lit("deleted"))
    events = F.when(F.col("_drop_seq").isNull(), F.array(own)).otherwise(F.array(own, deletion))
    return named.select("transaction_id", *BUSINESS, F.inline(events)).select(*LABELLED_COLUMNS)


def label_by_client(history: DataFrame) -> DataFrame:
    """Versions labelled per client, no tombstones: a client's first version is ``new``.

    Versions of a client are ordered by ``valid_from`` then ``transaction_id``.
    The first one is found by a map-side aggregation per client and matched back
    on its transaction and load, so the omnibus client never lands in one task.
    """
    firsts = history.groupBy("id_cliente").agg(
        F.min(F.struct("valid_from", "transaction_id", "opened_seq")).alias("_first")
    ).select(
        F.col("_first.transaction_id").alias("_id"), F.col("_first.opened_seq").alias("_seq"), F.lit(True).alias("_is_first"))
    # A load opens one version of an id at most. Compared from both sides instead of for equality, the
    # load is no part of the join's key, and the history stays partitioned by id.
    same_load = (F.col("opened_seq") <= F.col("_seq")) & (F.col("opened_seq") >= F.col("_seq"))
    labelled = history.join(firsts, (F.col("transaction_id") == F.col("_id")) & same_load, "left")
    return labelled.select(
        "transaction_id", *BUSINESS, "source_file", "delivery_id", "valid_from", "valid_to",
        F.lit(False).alias("is_deleted"),
        F.when(F.col("_is_first"), F.lit("new")).otherwise(F.lit("corrected")).alias("event_type"),
    )
