"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents, reshuffled every epoch. A document's virtual finish time is the
cumulative word count of its queue, itself included, divided by the source's weight. Sorting by that time
interleaves the sources in proportion to their weights, and the mix is the prefix that fits the budget. When
a source reaches the epoch limit, its remaining share is redistributed to the others.

Planning shuffles only sizes and hashes and uses range partitioning, so neither a very large source nor a very
large number of sources ends up in a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.corpus import WORD_PATTERN, text_or_empty
from headway.llm.running_totals import with_exclusive_running_totals
from headway.operators.merging import join_null_safe, join_summary
from headway.sources.workspace import ScratchTables, spool

MAX_EPOCHS = 3

_DOC_KEY = ["source", "doc_id", "identity"]


def round_robin_weights(*weights: float) -> Column:
    """Assign ``weights`` to the sources round-robin, in rank order."""
    return F.get(
        F.array(*map(F.lit, weights)), (F.col("rank") % len(weights)).cast("int")
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix of sources.

    ``schedule`` lists the selected documents, each with its start ``position`` in words. ``sources`` has each
    source's ``source_size``, ``target`` and ``last_turn``, the sort key of its last scheduled document.
    """

    schedule: DataFrame
    sources: DataFrame
    sizes: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and target, and the words and ``copies`` sampled."""
        last_sort_key = F.col("last_turn")
        copies = F.when(last_sort_key.isNull(), 0).otherwise(
            last_sort_key["epoch"]
            + (_epoch_sort_key(last_sort_key["epoch"]) <= last_sort_key).cast("int")
        )
        metrics = {"taken": F.col("size") * copies, "copies": copies}
        rows = join_summary(self.sizes, self.sources, ["source"]).withColumns(metrics)
        return rows.select(
            "doc_id", "size", "source_size", "target", *metrics, "source"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the scheduled ``docs`` in mix order, with all their columns and one row per sampled copy."""
        rows = docs.select(
            F.struct("*").alias("row"), "source", "doc_id", _identity_hash(self.seed)
        )
        return (
            join_null_safe(rows, self.schedule, _DOC_KEY)
            .orderBy("position")
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of whole documents with at most ``budget_share`` times the word count of ``docs``.

    ``weight`` is an expression over ``source`` and its zero-based ``rank`` (code point order, nulls last). Sources
    without a positive weight are excluded. The plan depends only on the rows and the ``seed``.

    Null sources and ids are treated as regular values. Null and blank texts have size 0 and are scheduled
    without consuming budget. Texts are never truncated, whatever their length. Duplicate rows all count and
    share one queue position. Ties in finish time are broken by source rank. Other columns are ignored, and
    empty input produces an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError("A mix needs a budget of at least 0 and at least one epoch")
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sizes = spool(docs.select("doc_id", "source", word_count, _identity_hash(seed)))
    with ScratchTables() as scratch:
        sources = scratch.store(_assign_source_weights(sizes, weight, scratch))
        total_words, total_weight = (
            total or 0
            for total in sources.agg(F.sum("source_size"), F.sum("weight")).first()
        )
        budget = budget_share * total_words
        capacity = max_epochs * F.col("source_size")
        words_per_weight = _solve_words_per_weight(
            sources, capacity, budget, total_weight, scratch
        )
        finish_times = scratch.store(
            _compute_virtual_finish_times(sizes, sources, max_epochs, scratch)
        )
        interleaved = with_exclusive_running_totals(
            finish_times,
            ["finish", "rank", "turn"],
            {"position": F.col("size")},
            scratch,
        )
        schedule = spool(
            interleaved.filter(F.col("position") + F.col("size") <= budget).drop("rank")
        )
        last_scheduled = schedule.groupBy("source").agg(
            F.max("turn").alias("last_turn")
        )
        targets = sources.select(
            "source",
            "source_size",
            F.least(capacity, words_per_weight * F.col("weight")).alias("target"),
        )
        return MixPlan(
            schedule,
            spool(join_null_safe(targets, last_scheduled, ["source"], "left")),
            sizes,
            seed,
        )


def _identity_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", text_or_empty()).alias("identity")


def _epoch_sort_key(epoch: Column) -> Column:
    """Return the key that orders a document within its source's queue for the given epoch."""
    return F.struct(epoch.alias("epoch"), F.xxhash64("identity", epoch).alias("draw"))


def _assign_source_weights(
    sizes: DataFrame, weight: Column, scratch: ScratchTables
) -> DataFrame:
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    increments = {"rank": F.lit(1), "earlier_sources": F.col("source_size")}
    ranked = with_exclusive_running_totals(
        source_sizes, [F.asc_nulls_last("source")], increments, scratch
    )
    return ranked.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))


def _solve_words_per_weight(
    sources: DataFrame,
    capacity: Column,
    budget: float,
    total_weight: float,
    scratch: ScratchTables,
) -> float:
    """Return the words per unit of weight after redistributing the unused share of exhausted sources.

    Each candidate rate assumes that the first k sources are exhausted. It is an underestimate unless exactly
    those sources are, so the maximum candidate is the true rate.
    """
    increments = {"spent": capacity, "retired": F.col("weight")}
    running_totals = with_exclusive_running_totals(
        sources.filter(F.col("weight") > 0),
        [capacity / F.col("weight"), "rank"],
        increments,
        scratch,
    )
    remaining_weight = F.greatest(total_weight - F.col("retired"), F.col("weight"))
    return (
        running_totals.agg(F.max((budget - F.col("spent")) / remaining_weight)).first()[
            0
        ]
        or 0.0
    )


def _compute_virtual_finish_times(
    sizes: DataFrame, sources: DataFrame, max_epochs: int, scratch: ScratchTables
) -> DataFrame:
    unique_docs = sizes.groupBy(*_DOC_KEY).agg(F.sum("size").alias("size"))
    sort_keys = F.explode(
        F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), _epoch_sort_key)
    ).alias("turn")
    queues = unique_docs.select(*_DOC_KEY, "size", sort_keys)
    running_totals = with_exclusive_running_totals(
        queues, [F.asc_nulls_last("source"), "turn"], {"ahead": F.col("size")}, scratch
    )
    cumulative_words = (
        F.col("ahead") + F.col("size") - max_epochs * F.col("earlier_sources")
    )
    weighted = join_summary(
        running_totals, sources.filter(F.col("weight") > 0), ["source"]
    )
    return weighted.select(
        *_DOC_KEY,
        "rank",
        "turn",
        "size",
        (cumulative_words / F.col("weight")).alias("finish")
    )
