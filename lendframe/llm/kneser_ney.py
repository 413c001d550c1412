"""Per-text surprisal under a modified Kneser-Ney trigram model trained in Spark.

A model must not score its own training texts, or outliers would appear the most likely. The texts
are therefore split into two folds, and each fold is scored by the model trained on the other.

The model is unpruned and several times as large as the corpus, so it is split into shards of sorted
hash arrays. Each *pass* over the texts shuffles the trigrams of only a subset of the shards. The
first stage counts n-grams and stores the partial counts shared across shards. Once those are
aggregated, the second stage rebuilds each shard, merges in the totals, and scores its trigrams.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright, xxhash64

from lendframe.llm.arrays import UniqueHashes, run_starts
from lendframe.llm.ngram_tables import (
    CONTEXT,
    COUNT_TYPE,
    PartialCounts,
    GramTable,
    ModelShard,
)
from lendframe.llm.parcels import pack_by_shard, assign_shards, unpack_column
from lendframe.llm.tasks import WorkerSingleton, iter_slices, text_or_empty
from lendframe.llm.trigrams import (
    SPLIT_BYTES,
    TrigramPartitioner,
    Trigrams,
    WordEncoder,
    compute_ngram_keys,
)
from lendframe.operators.bloom import bloom_exclude_rows, bloom_filter_rows
from lendframe.operators.joins import summarize, union_all
from lendframe.session import releasing_shuffles
from lendframe.sources.scratch import materialize, scratch_scope

_OCCURRENCES_SCHEMA = "shard int, codes binary, rare binary, readers binary"
_ENTRIES_SCHEMA = (
    "shard int, grams binary, values binary, kind int, sender int, is_total boolean"
)
_NO_SENDER = -1
# Surprisal is summed in fixed point so that the result is independent of summation order.
_UNITS_PER_NAT = 1 << 16
_SAMPLES_PER_SHARD = 200
# Texts of at least this many bytes are always sampled; shorter ones in proportion to their size.
_SAMPLED_BYTES = 100_000
_MAX_HOT_KEYS = 1 << 20
_MIN_SHARDS_PER_PASS = 8


class _ShardPlan(NamedTuple):
    dealer: TrigramPartitioner
    codes: WordEncoder


def text_key(text: str = "text") -> Column:
    """Return the key that identifies a text in the output of :func:`compute_mean_surprisal`."""
    return shiftright(xxhash64(text_or_empty(text)), 1)


def compute_mean_surprisal(
    docs: DataFrame,
    known_good: DataFrame | None = None,
    shard_words: int = 1_500_000,
    passes: int = 4,
) -> DataFrame:
    """Return the ``fold``, ``surprise`` and ``word_surprise`` of each ``text_key``.

    Both scores are in nats per word: ``surprise`` uses the full model, and ``word_surprise`` only
    its unigram order. Near-duplicates usually share a fold, which prevents leakage between them. If
    ``known_good`` is given, the model is trained on those texts only. Each task holds about
    ``shard_words`` trigrams, and more ``passes`` lower peak disk usage; neither affects the first
    six digits of a result. Every pass rereads the texts, so they should come from a stored table.

    Texts are deduplicated, and every word of each distinct text is counted once. Null texts and
    texts without words produce no row. A model trained on no words gives all texts the same score.
    """
    spark = docs.sparkSession
    inputs = [(docs, -1)] if known_good is None else [(docs, 0), (known_good, 1)]
    texts = union_all(
        df.select(text_key(), lit(fold), text_or_empty("text")).toDF(
            "key", "fold", "text"
        )
        for df, fold in inputs
    )
    with scratch_scope(spark) as persist_result, releasing_shuffles(spark):
        texts = _deduplicate_texts(texts)
        shard_plan = _plan_shards(texts, shard_words)
        plan = WorkerSingleton(spark, lambda: shard_plan)
        passes = min(passes, -(-shard_plan.dealer.shards // _MIN_SHARDS_PER_PASS))
        partition_pass = partial(_partition_trigrams, texts, plan, passes)
        totals = _aggregate_shared_totals(partition_pass, plan, passes)
        pass_sums = [
            materialize(
                _score_shards(
                    partition_pass(n, np.uint64),
                    totals.filter(f"shard % {passes} = {n}"),
                    plan,
                )
            )
            for n in range(passes)
        ]
        means = summarize(
            union_all(pass_sums).selectExpr(
                "*", "reader >> 1 AS text_key", "reader & 1 AS fold"
            ),
            ["text_key", "fold"],
            **{
                name: f"sum({name}) / sum(words) / {_UNITS_PER_NAT}"
                for name in ("surprise", "word_surprise")
            },
        )
        return persist_result(means if known_good is None else means.filter("fold = 0"))


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate texts, shuffling and materializing only those that may have a duplicate."""
    key_columns = ["key", "fold"]
    duplicate_keys = materialize(
        summarize(texts, key_columns, n="count(*)").filter("n > 1")
    )
    deduplicated = materialize(
        bloom_filter_rows(texts, duplicate_keys, key_columns).distinct()
    )
    return bloom_exclude_rows(texts, duplicate_keys, key_columns).union(deduplicated)


def _plan_shards(texts: DataFrame, shard_words: int) -> _ShardPlan:
    """Estimate the shard count, hot keys and common words from a sample; scores are unaffected."""
    stride = max(1, shard_words // _SAMPLES_PER_SHARD)

    def sample_key_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            trigrams, rng = Trigrams.of(chunk["text"]), np.random.default_rng(
                chunk.nbytes
            )
            sample_rates = np.repeat(
                chunk["chance"].to_numpy(), np.diff(trigrams.offsets)
            )
            sample_indices = np.flatnonzero(
                rng.random(len(sample_rates)) * sample_rates * stride < 1
            )
            first, middle, last = (words[sample_indices] for words in trigrams.grams)
            word_counts = _key_counts(0, trigrams.grams[0])
            yield word_counts.filter(pc.greater(word_counts["n"], 1))
            for size, grams in enumerate(
                ([middle], [middle, last], [first, middle, last]), 1
            ):
                yield _key_counts(size, compute_ngram_keys(grams))

    sample_rate_expr = f"least(greatest(octet_length(text) / {_SAMPLED_BYTES}, 1 / {stride}), 1) AS chance"
    sampled_texts = texts.selectExpr("text", sample_rate_expr).filter(
        "rand(0) < chance"
    )
    sampled_counts = sampled_texts.mapInArrow(
        sample_key_counts, "size long, key long, n long"
    )
    estimated_counts = materialize(
        summarize(sampled_counts, ["size", "key"], words=f"sum(n) * {stride}")
    )
    repeated_words = estimated_counts.filter("size = 0").selectExpr(
        "*", "key & 65535 AS code"
    )
    common_words = (
        summarize(repeated_words, ["code"], key="max_by(key, words)")
        .toArrow()["key"]
        .to_numpy()
    )

    total_words = (
        estimated_counts.filter("size = 1").agg(F.sum("words")).first()[0] or 0
    )
    hot_ngrams = estimated_counts.filter(
        f"size > 0 AND words > {max(shard_words // 2, total_words // _MAX_HOT_KEYS)}"
    )
    sizes, keys, counts = (column.to_numpy() for column in hot_ngrams.toArrow().columns)
    order = np.argsort(keys := keys.view(np.uint64))
    hot_keys = [keys[order][sizes[order] == size] for size in (1, 2, 3)]
    salt_counts = 3 * counts[order][sizes[order] == 1] // shard_words + 1
    partitioner = TrigramPartitioner(
        total_words // shard_words + 1, hot_keys, salt_counts
    )
    return _ShardPlan(partitioner, WordEncoder(common_words.view(np.uint64)))


def _key_counts(size: int, keys: np.ndarray) -> pa.RecordBatch:
    unique = UniqueHashes(keys)
    columns = [
        np.full(len(unique.keys), size),
        unique.keys.view(np.int64),
        unique.counts,
    ]
    return pa.record_batch(columns, ["size", "key", "n"])


def _read(texts: pa.RecordBatch) -> tuple[Trigrams, np.ndarray]:
    """Return the trigrams and the *reader* ID of each: its text key followed by the fold bit."""
    trigrams = Trigrams.of(texts["text"])
    assigned_folds = texts["fold"].to_numpy()
    folds = np.where(
        assigned_folds < 0, trigrams.folds().view(np.int64), assigned_folds
    )
    reader_ids = (texts["key"].to_numpy() << 1 | folds).view(np.uint64)
    return trigrams, np.repeat(reader_ids, np.diff(trigrams.offsets))


def _partition_trigrams(
    texts: DataFrame,
    plan: WorkerSingleton[_ShardPlan],
    passes: int,
    number: int,
    reader_type: type,
) -> GroupedData:
    """Group one pass's trigrams by shard. Counting needs only the low byte of each reader ID."""

    def select_pass_trigrams(chunk: pa.RecordBatch) -> list[np.ndarray]:
        partitioner, (trigrams, reader_ids) = plan.value.dealer, _read(chunk)
        shards = partitioner.deal(trigrams.grams, reader_ids)
        selected = np.flatnonzero(
            (shards // passes * passes + number == shards) & trigrams.real
        )
        return [
            column.take(selected) for column in (shards, reader_ids, *trigrams.grams)
        ]

    def partition_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            parts = (
                select_pass_trigrams(chunk[rows])
                for rows in iter_slices(chunk["text"], SPLIT_BYTES)
            )
            shards, reader_ids, *grams = map(np.concatenate, zip(*parts))
            encoded_words = plan.value.codes.encode(grams)
            yield pack_by_shard(
                shards, **encoded_words, readers=reader_ids.astype(reader_type)
            )

    return texts.mapInArrow(partition_batches, _OCCURRENCES_SCHEMA).groupBy("shard")


def _build_model_shard(
    occurrences: pa.Table, reader_ids: np.ndarray, plan: _ShardPlan
) -> ModelShard:
    codes = unpack_column(occurrences["codes"], np.uint16)
    grams = plan.codes.decode(codes, unpack_column(occurrences["rare"], np.uint64))
    return ModelShard(grams, reader_ids.astype(np.uint8) & 1, plan.dealer)


def _aggregate_shared_totals(
    partition_pass: Callable[..., GroupedData],
    plan: WorkerSingleton[_ShardPlan],
    passes: int,
) -> DataFrame:
    """Count n-grams per shard, then route the global totals of shared entries back to each shard."""
    num_shards = plan.value.dealer.shards
    hot_keys = plan.value.dealer.hot

    def count_shard(occurrences: pa.Table) -> pa.Table:
        shard = _build_model_shard(
            occurrences, unpack_column(occurrences["readers"], np.uint8), plan.value
        )
        return _partition_entries(
            shard.shared_entries(), occurrences["shard"][0].as_py(), num_shards
        )

    def sum_partial_counts(partials: pa.Table) -> pa.Table:
        size = max(partials["kind"][0].as_py(), 1)
        grams = unpack_column(partials["grams"], np.uint64).reshape(-1, size)
        values = unpack_column(partials["values"], COUNT_TYPE).reshape(len(grams), -1)
        table = GramTable.of(list(grams.T), values)
        lengths = pc.binary_length(partials["grams"]).to_numpy() // grams[0].nbytes
        senders = np.repeat(partials["sender"].to_numpy(), lengths)
        requested = np.flatnonzero(senders != _NO_SENDER)
        sums = table.counts.take(table.places[requested], axis=0)
        totals = pack_by_shard(
            senders[requested], grams=np.empty((len(requested), 0)), values=sums
        )
        kind, shard = (partials[name][0].as_py() for name in ("kind", "shard"))
        totals = pa.table(_add_routing_columns(totals, kind, shard, is_total=True))
        if kind == CONTEXT:
            return totals
        return pa.concat_tables(
            [totals, _partition_entries(table.consequences(), _NO_SENDER, num_shards)]
        )

    pass_counts = [
        partition_pass(number, np.uint8).applyInArrow(count_shard, _ENTRIES_SCHEMA)
        for number in range(passes)
    ]
    with scratch_scope(pass_counts[0].sparkSession) as persist_result:
        pass_counts, aggregated = list(map(materialize, pass_counts)), []
        # Aggregate higher orders first, since their totals feed the lower orders and the contexts.
        for kind in (*(size for size in (3, 2) if len(hot_keys[size - 1])), 1, CONTEXT):
            partials = union_all([*pass_counts, *aggregated]).filter(
                f"kind = {kind} AND NOT is_total"
            )
            aggregated.append(
                persist_result(
                    partials.groupBy("shard").applyInArrow(
                        sum_partial_counts, _ENTRIES_SCHEMA
                    )
                )
            )
    return union_all(aggregated).filter("is_total")


def _partition_entries(
    entries: Iterable[PartialCounts], sender: int, num_shards: int
) -> pa.Table:
    """Range-partition entries by key, so that their totals are returned in the same order."""
    batches = []
    for kind, grams, values in entries:
        columns = {"grams": np.column_stack(grams), "values": values.astype(COUNT_TYPE)}
        batches.append(
            _add_routing_columns(
                pack_by_shard(
                    assign_shards(compute_ngram_keys(grams), num_shards), **columns
                ),
                kind,
                sender,
            )
        )
    return pa.Table.from_batches(batches)


def _add_routing_columns(
    batch: pa.RecordBatch, kind: int, sender: int, is_total: bool = False
) -> pa.RecordBatch:
    routing_values = {
        "kind": np.int32(kind),
        "sender": np.int32(sender),
        "is_total": is_total,
    }
    for name, value in routing_values.items():
        batch = batch.append_column(name, pa.repeat(value, len(batch)))
    return batch


def _score_shards(
    sharded_trigrams: GroupedData, totals: DataFrame, plan: WorkerSingleton[_ShardPlan]
) -> DataFrame:
    """Return the word count (``words``) and surprisal sums of each ``reader`` in these shards."""

    def score_shard(occurrences: pa.Table, shard_totals: pa.Table) -> pa.Table:
        shard_totals, reader_ids = shard_totals.sort_by("sender"), unpack_column(
            occurrences["readers"], np.uint64
        )
        totals_by_kind = {
            kind: unpack_column(
                shard_totals.filter(pc.field("kind") == kind)["values"], COUNT_TYPE
            )
            for kind in (CONTEXT, 1, 2, 3)
        }
        unigram_probs, _, trigram_probs = _build_model_shard(
            occurrences, reader_ids, plan.value
        ).probabilities(totals_by_kind)
        starts = run_starts(reader_ids)
        run_sums = [np.diff(starts, append=len(reader_ids))] + [
            np.add.reduceat(
                np.rint(np.log(probs) * -_UNITS_PER_NAT), starts, dtype=float
            )
            for probs in (trigram_probs, unigram_probs)
        ]
        columns = {
            "readers": reader_ids[starts],
            "sums": np.column_stack(run_sums).astype(COUNT_TYPE),
        }
        return pa.table(
            pack_by_shard(
                assign_shards(reader_ids[starts], plan.value.dealer.shards), **columns
            )
        )

    def sum_partial_scores(partials: pa.Table) -> pa.Table:
        sums = unpack_column(partials["sums"], COUNT_TYPE).reshape(-1, 3)
        table = GramTable.of([unpack_column(partials["readers"], np.uint64)], sums)
        columns = [table.keys.view(np.int64), *table.counts.T.astype(np.int64)]
        return pa.table(columns, ["reader", "words", "surprise", "word_surprise"])

    cogrouped = sharded_trigrams.cogroup(totals.groupBy("shard"))
    partials = cogrouped.applyInArrow(
        score_shard, "shard int, readers binary, sums binary"
    ).groupBy("shard")
    return partials.applyInArrow(
        sum_partial_scores, "reader long, words long, surprise long, word_surprise long"
    )
