"""Mix sources to target weights by upsampling and downsampling documents, using only DataFrame functions.

    sizes = document_sizes(docs)
    plan = plan_mix(sizes, cyclic_weights(source_sizes(sizes), (5, 2, 1)))
    mixed = repeat_documents(count_copies(docs, plan))

A source's sampling *rate* is its target size divided by its actual size. Each document gets floor(rate) copies,
plus one more with probability equal to the fractional part of the rate. Sampling is hash-based, so it is
deterministic across reruns and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmart.functions.columns import record, total
from goalmart.llm.tables import LookupTable
from goalmart.llm.texts import text_or_empty
from goalmart.operators.frames import gathered
from goalmart.operators.ordered import position, scan, range_partition
from goalmart.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
_SAMPLING_RESOLUTION = 1 << 52


def _source_key(source_col: str) -> Column:
    """Build a null-safe join key that treats null as a distinct source."""
    return F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))


def _copies(doc_id: Column, rate: Column, seed: Column) -> Column:
    uniform_draw = (
        F.pmod(F.xxhash64(doc_id, seed), F.lit(_SAMPLING_RESOLUTION))
        / _SAMPLING_RESOLUTION
    )
    return F.floor(rate) + (uniform_draw < rate - F.floor(rate)).cast("long")


def document_sizes(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `source` and `size` in words (0 for null text), materialized to avoid recounting."""
    word_count = F.regexp_count(text_or_empty(text_col), F.lit(WORD)).cast("long")
    sizes = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        word_count.alias("size"),
    )
    return materialize(sizes, "document-sizes")


def source_sizes(sizes: DataFrame) -> DataFrame:
    """Sum document sizes into `source_size` for each `source`, including the null source."""
    return gathered(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a `weight` column by assigning `weights` round-robin to sources in code point order, nulls last."""
    numbered = scan(
        range_partition(sources, [F.asc_nulls_last("source")]), _number=position()
    )
    weight_index = ((F.col("_number") - 1) % len(weights)).cast("int")
    return numbered.select(
        *sources.columns,
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight")
    )


def _compute_sampling_rates(
    sources: DataFrame, budget_fraction: float, max_repeats: float
) -> DataFrame:
    """Add `target` and `rate` by allocating the budget by weight and redistributing the excess from capped sources."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    capacity = F.col("source_size") * float(max_repeats)
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = capacity <= weight * words_per_weight
        budget, capped_count, capped_words, uncapped_weight = sources.agg(
            total("source_size") * float(budget_fraction),
            F.count_if(is_capped),
            total(F.when(is_capped, capacity)),
            total(F.when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        prev_capped_count = capped_count
    rate = F.least(
        F.lit(float(max_repeats)),
        F.zeroifnull(F.try_divide(weight * words_per_weight, F.col("source_size"))),
    )
    return sources.withColumns(
        {"target": F.least(capacity, weight * words_per_weight), "rate": rate}
    )


def plan_mix(
    sizes: DataFrame,
    sources: DataFrame,
    budget_fraction: float = 1.0,
    max_repeats: float = 3,
    seeds: Sequence[int] = range(16),
) -> LookupTable:
    """Build the sampling plan for `count_copies`: each source's `source_size`, `target`, `rate` and `seed`.

    `sources` is the output of `source_sizes` plus a `weight` column; null or negative weights count as 0. The budget
    is `budget_fraction` of the total word count, and each source is capped at `max_repeats` times its size. A source
    with no words has rate 0. A single sample can miss a small source's target by a wide margin, so each source uses
    the seed in `seeds` that comes closest, with ties going to the smallest seed.
    """
    rates = _compute_sampling_rates(
        materialize(gathered(sources), "weighted-sources"), budget_fraction, max_repeats
    )
    keyed_rates = rates.select(
        _source_key("source").alias("key"), "source_size", "target", "rate"
    )
    rate_lookup = LookupTable(keyed_rates, ["key"], "rates")

    def evaluate_seed(seed: int) -> Column:
        sampled_words = F.sum(
            F.col("size")
            * _copies(F.col("doc_id"), F.col("rate"), F.lit(seed).cast("long"))
        )
        return record(
            miss=F.abs(sampled_words - F.col("target")), seed=F.lit(seed).cast("long")
        )

    sizes_with_rates = rate_lookup.join(sizes.withColumn("key", _source_key("source")))
    plan = sizes_with_rates.groupBy(*rate_lookup.rows.columns).agg(
        F.array_min(F.array(*map(evaluate_seed, seeds)))["seed"].alias("seed")
    )
    return LookupTable(plan, ["key"], "mix-plan")


def count_copies(
    docs: DataFrame,
    plan: LookupTable,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add the `source_size`, `target`, `rate` and `seed` of each row's source, and the row's number of `copies`.

    Preserves all rows and overwrites columns with these names. Within a source, rows with the same id (including
    null) get the same number of copies. Sources missing from the plan get 0 copies.
    """
    plan_columns = {
        name: F.col(name) for name in ("source_size", "target", "rate", "seed")
    }
    docs_with_plan = plan.attach(docs, [_source_key(source_col)], **plan_columns)
    return docs_with_plan.withColumn(
        "copies", F.zeroifnull(_copies(F.col(id_col), F.col("rate"), F.col("seed")))
    )


def repeat_documents(docs: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a 1-based `copy` index."""
    sampled_docs = docs.where(F.col("copies") > 0)
    return sampled_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies")))
    )
