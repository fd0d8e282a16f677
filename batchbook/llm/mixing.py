"""Mix the sources of a corpus to target weights using Pareto order sampling.

Each document is first replicated as many times as its whole source fits into the source's target.
The remaining words are sampled without replacement and with unequal probabilities: documents are
ranked by the ratio of random odds to their inclusion odds, and selected in that order until the
sample reaches its fixed size. See Rosén, "On sampling with probability proportional to size"
(1997).

The sample size is measured in words rather than documents, since document lengths vary by three
orders of magnitude.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    nanvl,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from batchbook.llm.frames import pack_columns, make_text_udf, unpack_columns
from batchbook.operators.joins import HotKeys, lookup
from batchbook.operators.sequences import position, running_sum, scan
from batchbook.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Documents with the same source and priority have the same inclusion probability.
STRATUM_COLUMNS = ["source", "priority"]

# Word counts are first aggregated into this many rank buckets, so that only the bucket containing
# the sample cutoff needs sorting.
RANK_BUCKETS = 1_024


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return make_text_udf(lambda content: len(content.split()), "long")(text)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and each document's number of ``copies`` in the mix.

    The word budget is allocated to sources by weight. Each source is capped at ``max_copies`` times
    its size, and the excess is redistributed. A source's sampled word count is within half a
    document of its target.

    Args:
        docs: Documents with ``doc_id``, ``text`` and ``source``. All rows are returned, and other
            columns are preserved unless an output column has the same name. A null source is
            treated like any other. Texts without words get no copies. Duplicate rows have the same
            rank and are sampled together as one document.
        weights: A mapping from source to weight, where omitted sources get 0; or a sequence that is
            assigned round-robin to the sources in code point order, nulls last.
        budget_share: The size of the mix, as a fraction of the total word count.
        max_copies: The maximum number of copies of any document.
        priority: The sampling weight within a source, to which the probability of an extra copy is
            proportional. Null and negative values count as 0. Defaults to the bit length of the
            word count, which slightly favours complete texts over fragments.
        seed: The random seed. Results are deterministic regardless of input partitioning.
    """
    size = word_count("text")
    priority = length(F.bin(size)) if priority is None else priority
    random_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    packed_docs = pack_columns(
        docs,
        source=col("source"),
        size=size,
        priority=greatest(nanvl(priority.cast("double"), lit(0.0)), lit(0.0)),
        draw=(random_bits + 0.5) / 2**52,
    )
    sampling_units = materialize(packed_docs.drop("row"))
    hot_keys = HotKeys(sampling_units, STRATUM_COLUMNS, ["draw"])

    strata = materialize(
        sampling_units.groupBy(*STRATUM_COLUMNS).agg(F.sum("size").alias("words"))
    )
    targets = _compute_source_targets(strata, weights, budget_share, max_copies)
    probabilities = materialize(_compute_inclusion_probabilities(strata, targets))
    candidates = lookup(
        sampling_units,
        probabilities,
        STRATUM_COLUMNS,
        "inner",
        match_nulls=True,
        hot=hot_keys,
    )
    sampling_plan = materialize(
        _join_on_source(probabilities, _find_sample_cutoffs(candidates), "left")
    )

    is_sampled = (_rank_bucket() < col("last_band")) | (
        _pareto_rank() <= col("last_rank")
    )
    copies = col("whole_copies") + when((col("chance") > 0) & is_sampled, 1).otherwise(
        0
    )
    return unpack_columns(
        lookup(
            packed_docs,
            sampling_plan,
            STRATUM_COLUMNS,
            "inner",
            match_nulls=True,
            hot=hot_keys,
        ),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=when(col("size") > 0, copies).otherwise(0),
    )


def build_mixed_corpus(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return each input row unchanged, once per copy that `mix_sources` assigns to it."""
    input_columns = {name: col(name) for name in ("doc_id", "text", "source")}
    if options.get("priority") is not None:
        input_columns["priority"], options["priority"] = options["priority"], col(
            "priority"
        )
    mixed = mix_sources(pack_columns(docs, **input_columns), weights, **options)
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return unpack_columns(mixed.select("row", repeats))


def _join_on_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    return lookup(df, materialize(sources), ["source"], how, match_nulls=True)


def _compute_source_targets(
    strata: DataFrame, weights: Weights, budget_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, the full copies that fit in it, and the remainder ``wanted``."""
    n_words = strata.agg(F.sum("words")).first()[0] or 0
    sources = strata.groupBy("source").agg(F.sum("words").alias("source_size"))
    weighted = _with_source_weights(
        sources.withColumn("corpus", lit(0)), weights
    ).withColumns(
        {
            "room": col("source_size") * float(max_copies),
            "spare_room": lit(float(n_words * (max_copies - budget_share))),
        }
    )
    whole_copies = coalesce(floor(try_divide("share", "source_size")), lit(0))
    return _allocate_capped_shares(weighted, "corpus", "source").select(
        "source",
        "source_size",
        col("share").alias("target"),
        whole_copies.alias("whole_copies"),
        (col("share") - whole_copies * col("source_size")).alias("wanted"),
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight = when(lit(False), 0.0)
        for name, value in weights.items():
            weight = weight.when(col("source").eqNullSafe(name), float(value))
        return sources.withColumn("weight", weight.otherwise(0.0))
    flagged = sources.withColumn("is_unnamed", col("source").isNull())
    numbered = scan(
        flagged, ["corpus"], ["is_unnamed", "source"], {"place": position()}
    )
    weight_array = lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", weight_array[(col("place") - 1) % len(weights)]
    )


def _compute_inclusion_probabilities(
    strata: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute inclusion probabilities proportional to priority, capped at 1."""
    weighted = _join_on_source(strata, targets).withColumns(
        {
            "weight": col("priority") * col("words"),
            "room": col("words").cast("double"),
            "spare_room": col("source_size") - col("wanted"),
        }
    )
    probability = coalesce(try_divide("share", "words"), lit(0.0))
    allocated = _allocate_capped_shares(weighted, "source", "priority")
    return allocated.select(*targets.columns, "priority", probability.alias("chance"))


def _allocate_capped_shares(
    df: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Allocate each member a ``share`` proportional to ``weight`` and capped at ``room``.

    ``spare_room`` is the group's total capacity to leave unallocated. This is water-filling:
    repeatedly redistributing the excess converges to a single level of share per unit of weight.
    The members below their cap form a prefix when sorted by descending capacity per weight, so the
    level is the maximum over all such prefixes and no iteration is needed.
    """
    members = materialize(df.withColumn("tightness", -try_divide("room", "weight")))
    running_sums = {
        "rooms": running_sum(col("room")),
        "weights": running_sum(col("weight")),
    }
    level = try_divide(col("rooms") - col("spare_room"), "weights")
    prefix_sums = scan(members, [group_col], ["tightness", member_col], running_sums)
    levels = materialize(
        prefix_sums.groupBy(group_col).agg(F.max(level).alias("level"))
    )
    uncapped_share = coalesce(col("level") * col("weight"), lit(0.0))
    with_levels = lookup(members, levels, [group_col], "inner", match_nulls=True)
    return with_levels.withColumn("share", least("room", uncapped_share))


def _pareto_rank() -> Column:
    """Return Q / (1 + Q), where Q is the ratio of random odds to inclusion odds.

    The rank is at most 1, and is 0 for documents with an inclusion probability of 1.
    """
    draw, probability = col("draw"), col("chance")
    return (
        draw * (1 - probability) / (draw * (1 - probability) + probability * (1 - draw))
    )


def _rank_bucket() -> Column:
    return floor(_pareto_rank() * RANK_BUCKETS)


def _find_sample_cutoffs(candidates: DataFrame) -> DataFrame:
    """Find each source's cutoff bucket (``last_band``) and the ``last_rank`` sampled within it."""
    ranked = candidates.where((col("chance") > 0) & (col("size") > 0)).select(
        "source",
        "size",
        "wanted",
        _rank_bucket().alias("band"),
        _pareto_rank().alias("rank"),
    )
    buckets = (
        _compute_remaining_budget(ranked, "band")
        .where(col("wanted") > 0)
        .groupBy("source")
    )
    cutoff_buckets = buckets.agg(
        F.max("band").alias("band"), F.min("wanted").alias("wanted")
    )
    cutoff_buckets = materialize(cutoff_buckets)

    boundary_docs = lookup(
        ranked.drop("wanted"), cutoff_buckets, ["source", "band"], "inner", True
    )
    sampled = _compute_remaining_budget(boundary_docs, "rank").where(
        col("wanted") >= col("words") / 2
    )
    cutoff_ranks = sampled.groupBy("source").agg(F.max("rank").alias("last_rank"))
    cutoffs = cutoff_buckets.select("source", col("band").alias("last_band"))
    return _join_on_source(cutoffs, cutoff_ranks, "left")


def _compute_remaining_budget(ranked: DataFrame, order_col: str) -> DataFrame:
    """Sum ``words`` per source and ``order_col`` value, with the budget still ``wanted`` before it."""
    word_counts = ranked.groupBy("source", order_col, "wanted").agg(
        F.sum("size").alias("words")
    )
    cumulative = scan(
        materialize(word_counts),
        ["source"],
        [order_col],
        {"so_far": running_sum(col("words"))},
    )
    return cumulative.withColumn(
        "wanted", col("wanted") - (col("so_far") - col("words"))
    )
