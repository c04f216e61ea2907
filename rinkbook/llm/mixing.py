"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled for every epoch. A document's virtual finish time is the
source's cumulative token count, including that document, divided by the source's target. Sorting by finish
time interleaves the queues so that every contiguous range of the output has the target proportions. The
output is truncated at the token budget. Both running sums are computed in blocks to avoid skew on large sources.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkbook.operators.sequences import add_global_row_index
from rinkbook.operators.skew import join_summary
from rinkbook.staging import materialize


@dataclass(frozen=True)
class Mix:
    """The result of :func:`mix_sources`.

    ``schedule`` has one row each time a document is selected: its key, ``source``, ``size``, ``epoch``
    (0-based), ``finish_time`` and ``position`` in the mix (0-based). ``usage`` has one row per document,
    selected or not: its key, ``size``, ``source_size``, its source's ``target``, and the tokens ``taken``.
    """

    schedule: DataFrame
    usage: DataFrame


def word_count(text: str | Column = "text") -> Column:
    """Count the words delimited by spaces, tabs and line breaks."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern`` in source order, nulls last."""
    sources = docs.select(F.col(source).alias("source")).distinct()
    indexed = add_global_row_index(sources, [], [F.asc_nulls_last("source")]).rows
    weight = F.get(
        F.lit(list(map(float, pattern))), (F.col("position") % len(pattern)).cast("int")
    )
    return indexed.select("source", weight.alias("weight"))


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add a token ``target`` to ``sources``, which has one row of ``source_size`` and ``weight`` per source.

    The budget is allocated by weight and capped at ``max_epochs`` times each source's size. Any excess is
    redistributed among the remaining sources until none exceeds its cap.
    """
    limit = max_epochs * F.col("source_size")
    weight = F.col("weight")
    scale, prev_uncapped = 0.0, None
    while True:
        is_capped = weight * scale >= limit
        capped_tokens, uncapped_weight, num_uncapped = sources.agg(
            F.zeroifnull(F.sum(F.when(is_capped, limit))),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(~is_capped),
        ).first()
        if num_uncapped == prev_uncapped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(limit.cast("double"), weight * scale)
            )
        scale = max(scale, (budget - capped_tokens) / uncapped_weight)
        prev_uncapped = num_uncapped


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    size: Column | None = None,
) -> Mix:
    """Select whole documents up to ``share`` times the corpus's tokens, each at most ``max_epochs`` times.

    ``weights`` has ``source`` and ``weight`` columns. Weights of duplicate sources are summed, and sources
    without a positive weight are excluded. Null is a valid source. ``size`` is a row's token count and
    defaults to :func:`word_count`; rows with a null or zero size are never selected. Every row is a separate
    document, even with a duplicate or null key. The mix is deterministic per seed, regardless of partitioning.
    """
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    columns = F.col(key).alias("id"), F.col(source).alias("source"), size.alias("size")
    doc_sizes = materialize(
        docs.select(*columns, F.monotonically_increasing_id().alias("row"))
    )

    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = join_summary(sources, source_weights, ["source"], "left")
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    budget = share * sources.agg(F.zeroifnull(F.sum("source_size"))).first()[0]
    doc_sizes = join_summary(
        doc_sizes, compute_source_targets(sources, budget, max_epochs), ["source"]
    )

    eligible = doc_sizes.filter((F.col("size") > 0) & (F.col("target") > 0)).drop(
        "source_size", "weight"
    )
    eligible = eligible.withColumn("epoch", F.explode(F.lit(list(range(max_epochs)))))
    shuffle_order = [
        "epoch",
        F.xxhash64("id", "epoch", F.lit(seed)),
        "id",
        "size",
        "row",
    ]
    queues = add_global_row_index(eligible, ["source"], shuffle_order).with_running_sum(
        "sent", F.col("size")
    )
    timed = queues.rows.withColumn("finish_time", F.col("sent") / F.col("target")).drop(
        "position", "target"
    )
    merged = add_global_row_index(
        timed, [], ["finish_time", "source", "sent"]
    ).with_running_sum("spent", F.col("size"))
    schedule = merged.rows.filter(F.col("spent") <= budget)

    selected_tokens = schedule.groupBy("row").agg(F.sum("size").alias("taken"))
    usage = doc_sizes.join(selected_tokens, "row", "left").fillna({"taken": 0})
    key_col = F.col("id").alias(key)
    return Mix(
        schedule.select(key_col, "source", "size", "epoch", "finish_time", "position"),
        usage.select(key_col, "size", "source_size", "target", "taken"),
    )
