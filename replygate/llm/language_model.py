"""An unpruned trigram language model, stored in sharded Elias-Fano tries.

Each order is smoothed towards the one below by a Dirichlet prior (MacKay and Peto, 1995), down to add-one unigrams::

    P(w | v)    = (c(v w)   + bigram_prior  * P(w))     / (c(v)   + bigram_prior)
    P(w | u, v) = (c(u v w) + trigram_prior * P(w | v)) / (c(u v) + trigram_prior)

N-grams are sharded by their last two words (Brants et al., 2007), and each shard's trie is keyed by v, then w, then u.
The only term stored in another shard is the backoff weight of the context u v. It is applied one token early, when
that bigram is already being looked up (Heafield, Koehn and Lavie, 2012), which leaves a text's total score unchanged.
Each token therefore needs only one shard, and no model-sized data is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from replygate.functions.hashing import splitmix64
from replygate.llm.arrays import sizes_to_offsets, is_run_start, radix_argsort
from replygate.llm.ngram_trie import (
    MISSING,
    TrieLevel,
    encode_level,
    open_trie,
    write_trie,
)
from replygate.llm.parcels import (
    PAYLOAD_DDL,
    iter_shard_indices,
    group_by_shard,
    pack_columns,
    to_payload_batch,
    unpack_columns,
    unpack_and_concat,
)
from replygate.llm.staging import save
from replygate.llm.vocabulary import (
    UNKNOWN_ID,
    Vocabulary,
    WordCounts,
    build_word_blocks,
)
from replygate.sources.workspace import new_scratch_location

# Bigrams with both ids below this are hot keys, salted with the preceding word to avoid skew.
# Any other bigram accounts for less than 1/256 of the tokens.
_NUM_HOT_IDS = 256
# Sort tokens in batches of this size so that identical n-grams are looked up once, then score them in smaller batches.
_SORT_BATCH_SIZE = 2_000_000
_SCORE_BATCH_SIZE = 1 << 17
_SCORES_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, unigram_score double, score double"


class SmoothingConfig(NamedTuple):
    """Dirichlet prior strengths and the quantization step for stored log10 probabilities."""

    bigram_prior: float = 2000.0
    trigram_prior: float = 200.0
    step: float = 1 / 64

    def cost(self, probabilities: np.ndarray) -> np.ndarray:
        return np.rint(-np.log10(probabilities) / self.step).astype(np.int64)


class _Tokens(NamedTuple):
    """A block's tokens as ``(earlier, last, word)`` trigrams. The initial context of each text is the end token."""

    earlier: np.ndarray
    last: np.ndarray
    word: np.ndarray
    document: np.ndarray

    @classmethod
    def of(cls, payload: bytes, training_only: bool = False) -> "_Tokens":
        _, train_flags, sizes, word = unpack_columns(payload)
        if training_only:
            word = word[np.repeat(train_flags > 0, sizes)]
            sizes = sizes[train_flags > 0]
        word = _downcast(word)
        doc_starts = sizes_to_offsets(sizes)[:-1]
        last = np.roll(word, 1)
        earlier = np.roll(last, 1)
        earlier[doc_starts] = UNKNOWN_ID
        return cls(
            earlier,
            last,
            word,
            np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes),
        )

    def take(self, indices: np.ndarray) -> "_Tokens":
        return _Tokens(*[column.take(indices) for column in self])

    def shards(self, num_shards: int) -> np.ndarray:
        salt = self.earlier * _is_hot_bigram(self.last, self.word)
        return splitmix64(
            splitmix64(splitmix64(self.last.astype(np.uint64)) + self.word) + salt
        ) % np.uint64(num_shards)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _is_hot_bigram(last: np.ndarray, word: np.ndarray) -> np.ndarray:
    return np.maximum(last, word) < _NUM_HOT_IDS


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
    for batch in batches:
        for block_id, payload in zip(batch["block"], batch["parcel"]):
            yield block_id.as_py(), payload.as_py()


def _count_hot_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_HOT_IDS**2, np.int64)
    for _, payload in _iter_blocks(batches):
        tokens = _Tokens.of(payload, training_only=True)
        hot_tokens = tokens.take(
            np.flatnonzero(_is_hot_bigram(tokens.last, tokens.word))
        )
        counts += np.bincount(
            hot_tokens.last.astype(np.int64) * _NUM_HOT_IDS
            + hot_tokens.word.astype(np.int64),
            minlength=len(counts),
        )
    yield pa.record_batch({"pair": np.flatnonzero(counts), "count": counts[counts > 0]})


@dataclass(frozen=True)
class _ShardedTries:
    """Lightweight state that tasks use to build and query the trie shards."""

    folder: str
    shards: int
    counts: WordCounts
    smoothing: SmoothingConfig
    hot_pairs: np.ndarray | None = None

    def _unigram(self, word_ids: np.ndarray) -> np.ndarray:
        return (self.counts.of(word_ids) + 1) / (
            self.counts.total + self.counts.distinct + 1
        )

    def send_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block_id, payload in _iter_blocks(batches):
            tokens = _Tokens.of(payload, training_only=True)
            payloads = []
            key_columns = tokens.last, tokens.word, tokens.earlier
            for shard, indices in iter_shard_indices(
                tokens.shards(self.shards), *key_columns
            ):
                ngrams = [column[indices] for column in key_columns]
                run_starts = np.flatnonzero(is_run_start(*ngrams))
                counts = np.diff(run_starts, append=len(indices))
                payloads.append(
                    (
                        shard,
                        block_id,
                        pack_columns(
                            *[column[run_starts] for column in ngrams], counts
                        ),
                    )
                )
            yield to_payload_batch(payloads)

    def build(self, payloads: pa.Table) -> pa.Table:
        """Build and write the trie for one shard.

        Each bigram stores its cost and its backoff cost as a context. Each trigram stores its cost reduction relative
        to the bigram.
        """
        columns, _ = unpack_and_concat(payloads["parcel"].to_pylist())
        order = radix_argsort(*columns[:3])
        last, word, earlier, count = (columns.pop(0)[order] for _ in range(4))
        is_bigram_start, trigram_starts = is_run_start(last, word), np.flatnonzero(
            is_run_start(last, word, earlier)
        )
        bigram_count, trigram_count = (
            np.add.reduceat(count, starts)
            for starts in (np.flatnonzero(is_bigram_start), trigram_starts)
        )
        has_context = earlier[trigram_starts] != UNKNOWN_ID
        trigram_starts, trigram_count = (
            trigram_starts[has_context],
            trigram_count[has_context],
        )
        earlier = earlier[trigram_starts]
        bigram_idx = is_bigram_start.cumsum()[trigram_starts] - 1
        last = last[is_bigram_start]
        word = word[is_bigram_start]
        is_hot = _is_hot_bigram(last, word)
        bigram_count[is_hot] = self.hot_pairs[
            last[is_hot] * _NUM_HOT_IDS + word[is_hot]
        ]

        (bigram_prior, trigram_prior, _), cost = self.smoothing, self.smoothing.cost
        bigram_prob = (bigram_count + bigram_prior * self._unigram(word)) / (
            self.counts.of(last) + bigram_prior
        )
        backoff = np.where(
            word == self.counts.end_id,
            1,
            trigram_prior / (bigram_count + trigram_prior),
        )
        cost_reduction = cost(bigram_prob)[bigram_idx] - cost(
            bigram_prob[bigram_idx] + trigram_count / trigram_prior
        )

        is_context_start = is_run_start(last)
        contexts = last[is_context_start]
        levels = [
            encode_level(1, np.zeros_like(contexts), contexts),
            encode_level(
                len(contexts),
                is_context_start.cumsum() - 1,
                word,
                cost(bigram_prob),
                cost(backoff),
            ),
            encode_level(len(word), bigram_idx, earlier, cost_reduction),
        ]
        write_trie(f"{self.folder}/{payloads['shard'][0]}.trie", levels)
        return pa.table({"bytes": [sum(map(len, levels))]})

    def send_tokens(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Route tokens to their shards.

        Any ``task`` can read any shard, so tokens beyond twice a shard's even share overflow to subsequent tasks.
        """
        for block_id, payload in _iter_blocks(batches):
            tokens = _Tokens.of(payload)
            chunk_size = 2 * len(tokens.word) // self.shards + 16
            chunks = [
                (shard, chunk_idx, indices[start : start + chunk_size])
                for shard, indices in iter_shard_indices(
                    tokens.shards(self.shards), tokens.last, tokens.word
                )
                for chunk_idx, start in enumerate(range(0, len(indices), chunk_size))
            ]
            requests = to_payload_batch(
                (shard, block_id, pack_columns(*tokens.take(indices)))
                for shard, _, indices in chunks
            )
            yield requests.append_column(
                "task",
                pa.array(
                    [shard + chunk_idx for shard, chunk_idx, _ in chunks], pa.int32()
                ),
            )

    def _costs(self, trie: list[TrieLevel], tokens: _Tokens) -> np.ndarray:
        contexts, bigrams, trigrams = trie
        bigram_idx = bigrams.find(
            contexts.find(np.zeros_like(tokens.last), tokens.last), tokens.word
        )
        trigram_idx = trigrams.find(bigram_idx, tokens.earlier)

        costs = np.empty_like(bigram_idx)
        is_unseen = bigram_idx == MISSING
        prior = self.smoothing.bigram_prior
        backoff = prior / (self.counts.of(tokens.last[is_unseen]) + prior)
        costs[is_unseen] = self.smoothing.cost(
            backoff * self._unigram(tokens.word[is_unseen])
        )
        costs[~is_unseen] = sum(
            values[bigram_idx[~is_unseen]] for values in bigrams.values
        )
        costs[trigram_idx != MISSING] -= trigrams.values[0][
            trigram_idx[trigram_idx != MISSING]
        ]
        return costs

    def _answer(
        self, trie: list[TrieLevel], requests: list[_Tokens]
    ) -> Iterator[bytes]:
        """Yield the total token cost per document for each request."""
        tokens = _Tokens(*map(np.concatenate, zip(*requests)))
        order = radix_argsort(tokens.last, tokens.word, tokens.earlier)
        costs = np.empty(len(tokens.word), np.int64)
        for indices in np.array_split(order, len(order) // _SCORE_BATCH_SIZE + 1):
            costs[indices] = self._costs(trie, tokens.take(indices))
        for start, stop in pairwise(
            sizes_to_offsets([len(request.word) for request in requests])
        ):
            totals = np.bincount(tokens.document[start:stop], costs[start:stop]).astype(
                np.int64
            )
            yield pack_columns(np.flatnonzero(totals), totals[totals != 0])

    def look_up(
        self, shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        trie = open_trie(f"{self.folder}/{shard}.trie", depth=3)
        block_iter = _iter_blocks(batches)
        while True:
            block_ids, requests, num_buffered = [], [], 0
            while num_buffered < _SORT_BATCH_SIZE and (block := next(block_iter, None)):
                block_ids.append(block[0])
                requests.append(_Tokens(*map(_downcast, unpack_columns(block[1]))))
                num_buffered += len(requests[-1].word)
            if not block_ids:
                return
            yield to_payload_batch(
                (shard, block_id, response)
                for block_id, response in zip(block_ids, self._answer(trie, requests))
            )

    def sum_up(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        doc_ids, train_flags, sizes, word_ids = unpack_columns(
            block["parcel"][0].as_py()
        )
        (doc_indices, costs), _ = unpack_and_concat(responses["parcel"].to_pylist())
        doc_starts = sizes_to_offsets(sizes)[:-1]
        return pa.table(
            {
                "doc_id": doc_ids,
                "trained": train_flags > 0,
                "n_tokens": sizes,
                "n_known": np.add.reduceat(
                    word_ids != UNKNOWN_ID, doc_starts, dtype=np.int64
                ),
                "unigram_score": np.add.reduceat(
                    np.log10(self._unigram(word_ids)), doc_starts
                ),
                "score": np.bincount(doc_indices, -costs, len(doc_ids))
                * self.smoothing.step,
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model backed by files in the shared folder, which must also be accessible to Arrow.

    Texts are lower-cased (A-Z only), split on ASCII whitespace and terminated with an end token. A null text is treated
    as empty, so it contains only that token. Rows with a null id are dropped; duplicate rows are counted and scored
    separately. A model trained on no data scores every text as 0, and empty input returns no rows.
    """

    vocabulary: Vocabulary
    corpus: DataFrame
    tries: _ShardedTries
    trie_bytes: int
    block_bytes: int

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        where: Column | None = None,
        smoothing: SmoothingConfig = SmoothingConfig(),
        block_bytes: int = 8 << 20,
        shard_tokens: int = 1_500_000,
    ) -> "LanguageModel":
        """Train on all documents, or only those matching ``where``.

        ``block_bytes`` and ``shard_tokens`` do not affect the scores.
        """
        spark = documents.sparkSession
        with build_word_blocks(
            documents, lit(True) if where is None else where, block_bytes
        ) as word_blocks:
            vocabulary = Vocabulary.of(word_blocks)
            corpus_df = save(vocabulary.encode(word_blocks), "ids")
            counts = vocabulary.counts()

        hot_bigram_counts = np.zeros(_NUM_HOT_IDS**2, np.int64)
        partial_counts_df = corpus_df.mapInArrow(
            _count_hot_bigrams, "pair long, count long"
        )
        for bigram_idx, count in (
            partial_counts_df.groupBy("pair").sum("count").collect()
        ):
            hot_bigram_counts[bigram_idx] = count

        folder = new_scratch_location(spark, "tries")
        folder.make_folder()
        tries = _ShardedTries(
            folder.uri(), counts.total // shard_tokens + 1, counts, smoothing
        )
        # Hot bigrams can be looked up in any shard, so replicate them to all. This also ensures every shard has a file.
        last, word = np.divmod(np.flatnonzero(hot_bigram_counts), _NUM_HOT_IDS)
        hot_payload = pack_columns(
            last, word, np.full_like(word, UNKNOWN_ID), np.zeros_like(word)
        )
        replicated_df = spark.range(tries.shards).select(
            col("id").cast("int"), "id", lit(hot_payload)
        )
        ngrams_by_shard = group_by_shard(
            corpus_df.mapInArrow(tries.send_counts, PAYLOAD_DDL).union(replicated_df),
            tries.shards,
        )
        builder = replace(tries, hot_pairs=hot_bigram_counts)
        shard_sizes_df = save(
            ngrams_by_shard.applyInArrow(
                lambda payloads: builder.build(payloads), "bytes long"
            ),
            "shards",
        )
        return cls(
            vocabulary,
            corpus_df,
            tries,
            shard_sizes_df.select(F.sum("bytes")).first()[0],
            block_bytes,
        )

    def score(self, documents: DataFrame | None = None) -> DataFrame:
        """Score the given documents, defaulting to all documents passed to ``train``.

        Returns ``doc_id``, ``trained`` (whether the row was used for training), ``n_tokens``, ``n_known`` (tokens seen
        in training), ``unigram_score`` (the add-one baseline) and ``score``. Both scores are log10 probabilities of
        the text.
        """
        tries, blocks_df = self.tries, self.corpus
        if documents is not None:
            with build_word_blocks(
                documents, lit(False), self.block_bytes
            ) as word_blocks:
                blocks_df = save(self.vocabulary.encode(word_blocks), "ids")

        def look_up_costs(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return tries.look_up(key[1].as_py(), batches)

        requests_df = blocks_df.mapInArrow(
            tries.send_tokens, f"{PAYLOAD_DDL}, task int"
        ).repartitionById(tries.shards, "task")
        costs_df = save(
            requests_df.groupBy("task", "shard").applyInArrow(
                look_up_costs, PAYLOAD_DDL
            ),
            "costs",
        )
        cogrouped = blocks_df.groupBy("block").cogroup(costs_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, responses: tries.sum_up(block, responses), _SCORES_SCHEMA
        )
