"""Document toxicity scoring based on clauses matched by a finite-state grammar.

Training learns two things from labels: a lexicon of additional insult words and stems, and a calibration that maps
matched evidence and text length to a toxicity probability.
"""

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from replygate.functions.text import null_to_empty
from replygate.llm.arrays import sizes_to_offsets, is_run_start, chunk_text_batches
from replygate.llm.staging import save, select_texts
from replygate.llm.toxicity_grammar import (
    STEM_WILDCARD,
    Tokens,
    build_clause_grammar,
    match_clauses,
    stem_words,
)
from replygate.llm.transducers import Transducer
from replygate.sources.sizing import repartition_if_small
from replygate.sources.workspace import scratch_scope

_CHUNK_BYTES = 4 << 20
# A candidate batch is cut short once it reaches this many (candidate, toxic text) matches.
_BATCH_PAIRS = 2_000_000
_STEM_LENGTHS = range(4, 9)
# Minimum number of distinct toxic texts that a candidate insult must occur in.
_MIN_DOC_FREQUENCY = 3
# Minimum gain for a lexicon entry, in texts: the residual weight of its toxic matches minus its clean matches.
_MIN_GAIN = 0.5
# Bias, evidence weight and evidence density weight of an untrained model. Also the prior mean during training.
_DEFAULT_CALIBRATION = (-4.0, 2.5, 3.0)
_PRIOR_STRENGTH = 0.1
# Cap the bias so that a text with no matches is never toxic, however many toxic examples the grammar misses.
_MAX_BIAS = -1.0
# Smoothing term added to the token count, so that weak evidence in a very short text does not get a high density.
_PADDING_TOKENS = 30
_ASSESSMENT_SCHEMA = (
    "score double, evidence double, tokens long, n_clauses long, worst_clause string"
)


def _count_terms(
    tokens: Tokens,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(vocabulary, text indices, term indices, counts)`` for whole words, then for each stem length."""
    token_text_indices = np.repeat(
        np.arange(len(tokens.bounds) - 1), np.diff(tokens.bounds)
    )
    for terms in [
        tokens.words,
        *(stem_words(tokens.words, length) for length in _STEM_LENGTHS),
    ]:
        encoded = terms.dictionary_encode()
        codes = encoded.indices.fill_null(-1).to_numpy()[tokens.codes]
        pairs = np.sort((token_text_indices << 32 | codes)[codes >= 0])
        run_starts = np.flatnonzero(is_run_start(pairs))
        yield encoded.dictionary, pairs[run_starts] >> 32, pairs[
            run_starts
        ] & 0xFFFFFFFF, np.diff(run_starts, append=len(pairs))


def _count_doc_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        for vocab, text_indices, term_indices, _ in _count_terms(
            Tokens.of(chunk["text"])
        ):
            counts = [
                np.bincount(
                    term_indices[is_toxic[text_indices] == label], minlength=len(vocab)
                )
                for label in (True, False)
            ]
            yield pa.record_batch([vocab, *counts], ["entry", "toxic", "clean"])


def _find_candidate_terms(
    batches: Iterator[pa.RecordBatch], candidates: pa.Array
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        for vocab, text_indices, term_indices, counts in _count_terms(
            Tokens.of(chunk["text"])
        ):
            columns = [
                chunk["example"].take(text_indices),
                pc.index_in(vocab, candidates).take(term_indices),
                counts,
            ]
            yield pa.record_batch(columns, ["example", "candidate", "hits"]).drop_null()


def _sum_residuals(
    batches: Iterator[pa.RecordBatch], examples: np.ndarray, unexplained: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        residuals = unexplained[np.searchsorted(examples, chunk["example"])]
        for vocab, text_indices, term_indices, _ in _count_terms(
            Tokens.of(chunk["text"])
        ):
            sums = np.zeros(len(vocab), np.int64)
            np.add.at(sums, term_indices, residuals[text_indices])
            yield pa.record_batch([vocab, sums], ["entry", "unexplained"]).filter(
                sums > 0
            )


def _rank_key(entry: str, toxic: int, clean: int, gain: int) -> tuple:
    """Return a best-first sort key: highest gain, highest ``toxic - clean``, words before stems, then longest entry."""
    return -gain, clean - toxic, entry.endswith(STEM_WILDCARD), -len(entry), entry


def _order_by_rank(candidates: DataFrame) -> DataFrame:
    """Sort the candidates in Spark, in the same order as ``_rank_key``."""
    entry, toxic, clean, gain = map(col, ["entry", "toxic", "clean", "gain"])
    return candidates.orderBy(
        -gain, clean - toxic, entry.endswith(STEM_WILDCARD), -F.length(entry), entry
    )


class _GreedyCover:
    """Selects lexicon entries by greedy set cover of the toxic texts.

    Each occurrence of a selected entry divides the text's residual weight by four, so a harmless word gains nothing
    from merely co-occurring with real insults, as in a group of near-duplicates. Entries already covered by a selected
    entry are skipped.
    """

    def __init__(self, examples: np.ndarray):
        self.examples = np.sort(examples)
        # Fixed-point weight of one text. Integer arithmetic keeps gains independent of summation order.
        self.whole = 1 << (62 - len(examples).bit_length())
        self.min_gain = int(_MIN_GAIN * self.whole)
        self.unexplained = np.full(len(examples), self.whole, np.int64)
        self.lexicon: dict[str, float] = {}
        self._chosen: set[tuple] = set()

    def choose(
        self, batch: list[dict], matches: pa.Table, next_best: dict | None
    ) -> list[str]:
        """Select entries from the batch until ``next_best``, the top candidate outside it, could rank higher.

        Returns the entries that were selected or rejected. Rejection is final because gains never increase.
        """
        matches = matches.sort_by(
            [("candidate", "ascending"), ("example", "ascending")]
        )
        text_indices = np.searchsorted(self.examples, matches["example"])
        counts = matches["hits"].to_numpy()
        offsets = sizes_to_offsets(
            np.bincount(matches["candidate"], minlength=len(batch))
        )

        heap = sorted(
            (_rank_key(**candidate), index) for index, candidate in enumerate(batch)
        )
        resolved = []
        while heap and (next_best is None or heap[0][0] < _rank_key(**next_best)):
            previous_rank, index = heapq.heappop(heap)
            entry, toxic, clean = (
                batch[index][name] for name in ("entry", "toxic", "clean")
            )
            match_slice = slice(offsets[index], offsets[index + 1])
            gain = (
                int(self.unexplained[text_indices[match_slice]].sum())
                - clean * self.whole
            )
            signature = (
                entry[: _STEM_LENGTHS[0]],
                text_indices[match_slice].tobytes(),
                counts[match_slice].tobytes(),
            )
            is_covered = any(
                entry[:length] + STEM_WILDCARD in self.lexicon
                for length in _STEM_LENGTHS
            )
            if gain < self.min_gain or is_covered or signature in self._chosen:
                resolved.append(entry)
            elif (rank := _rank_key(entry, toxic, clean, gain)) > previous_rank:
                heapq.heappush(heap, (rank, index))
            else:
                self.lexicon[entry] = toxic / (toxic + clean + 2)
                self._chosen.add(signature)
                self.unexplained[text_indices[match_slice]] >>= np.minimum(
                    2 * counts[match_slice], 63
                )
                resolved.append(entry)
        return resolved


def _build_features(evidence: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    density = 100 * evidence / (token_counts + _PADDING_TOKENS)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(density)]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_calibration(features: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with a Gaussian prior, using damped Newton steps."""
    weights = np.array(_DEFAULT_CALIBRATION)
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - toxic) + _PRIOR_STRENGTH * (
            weights - _DEFAULT_CALIBRATION
        )
        hessian = features.T * (
            probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / (1 + np.abs(step).max())
    weights[0] = min(weights[0], _MAX_BIAS)
    return tuple(weights.round(6).tolist())


@dataclass(frozen=True)
class ToxicityModel:
    """Learned ``insults`` with their weights, and the score ``calibration``. The defaults work without training."""

    insults: Mapping[str, float] = field(default_factory=dict)
    calibration: tuple[float, ...] = _DEFAULT_CALIBRATION

    def assess(self, texts: pa.Array, grammar: Transducer) -> pa.StructArray:
        tokens = Tokens.of(texts)
        clauses = match_clauses(tokens, self.insults, grammar)
        token_counts = np.diff(tokens.bounds)
        evidence = np.bincount(clauses.text, clauses.score, len(texts)).astype(float)

        worst_clauses = [None] * len(texts)
        order = np.lexsort([-clauses.score, clauses.text])
        for index in order[is_run_start(clauses.text[order])]:
            words = tokens.words.take(
                tokens.codes[clauses.start[index] : clauses.stop[index]]
            )
            worst_clauses[clauses.text[index]] = " ".join(words.to_pylist())
        columns = {
            "score": _sigmoid(
                _build_features(evidence, token_counts) @ self.calibration
            ),
            "evidence": evidence,
            "tokens": token_counts,
            "n_clauses": np.bincount(clauses.text, minlength=len(texts)),
            "worst_clause": pa.array(worst_clauses, pa.string()),
        }
        return pa.record_batch(columns).to_struct_array()


def _assessment_column(model: ToxicityModel) -> Column:
    @arrow_udf(_ASSESSMENT_SCHEMA)
    def assess_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grammar = build_clause_grammar()
        for chunk in chunk_text_batches(
            (pa.record_batch({"text": texts}) for texts in batches), _CHUNK_BYTES
        ):
            yield model.assess(chunk["text"], grammar)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it when pushing down a filter on the score.
    return assess_toxicity.asNondeterministic()(null_to_empty("text"))


def _learn_insult_weights(
    examples: DataFrame, toxic_rate: float, batch_size: int
) -> dict[str, float]:
    """Learn the insult lexicon and its weights.

    The full candidate set stays in Spark. The top candidates are collected to the driver one batch at a time, and the
    gains of the rest are recomputed after each batch.
    """
    toxic, clean = col("toxic"), col("clean")
    toxic_texts = examples.filter(toxic)
    cover = _GreedyCover(toxic_texts.select("example").toArrow()["example"].to_numpy())
    candidates = (
        examples.mapInArrow(
            _count_doc_frequencies, "entry string, toxic long, clean long"
        )
        .groupBy("entry")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(
            (toxic >= _MIN_DOC_FREQUENCY)
            & (toxic / (toxic + clean) >= (3 + toxic_rate) / 4)
        )
        .withColumn("unexplained", toxic * cover.whole)
    )
    gain = (col("unexplained") - clean * cover.whole).alias("gain")
    while True:
        eligible = save(
            candidates.select("entry", toxic, clean, gain).filter(
                col("gain") >= cover.min_gain
            ),
            "entries",
        )
        top_candidates = (
            _order_by_rank(eligible).limit(batch_size + 1).toArrow().to_pylist()
        )
        if not top_candidates:
            return cover.lexicon
        size = min(
            batch_size,
            np.searchsorted(
                np.cumsum([row["toxic"] for row in top_candidates]), _BATCH_PAIRS
            )
            + 1,
        )
        batch, next_best = top_candidates[:size], (
            top_candidates[size] if size < len(top_candidates) else None
        )
        find_matches = partial(
            _find_candidate_terms, candidates=pa.array([row["entry"] for row in batch])
        )
        matches = toxic_texts.mapInArrow(
            find_matches, "example long, candidate int, hits long"
        )
        resolved = pa.table(
            {"entry": cover.choose(batch, matches.toArrow(), next_best)}
        )
        if next_best is None:
            return cover.lexicon

        sum_residuals = partial(
            _sum_residuals, examples=cover.examples, unexplained=cover.unexplained
        )
        unresolved = eligible.join(
            broadcast(examples.sparkSession.createDataFrame(resolved)),
            "entry",
            "left_anti",
        )
        candidates = (
            toxic_texts.mapInArrow(sum_residuals, "entry string, unexplained long")
            .groupBy("entry")
            .agg(F.sum("unexplained").alias("unexplained"))
            .join(unresolved, "entry")
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    batch_size: int = 10_000,
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` of the ``(doc_id, toxic)`` labels, sampled by a hash of the id.

    Every word and stem that occurs predominantly in toxic texts is a lexicon candidate. Candidates are collected in
    batches of up to ``batch_size``, which does not affect the result. Null labels are ignored. Identical texts are
    deduplicated and treated as toxic if any of their labels is. Returns the default model if either class is missing.
    """
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sampled_labels = labels.orderBy(xxhash64("doc_id"), "doc_id", "toxic").limit(
        max_examples
    )
    by_text = (
        select_texts(documents)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(xxhash64("text").alias("example"))
    )
    with scratch_scope():
        examples = repartition_if_small(
            save(
                by_text.agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")),
                "examples",
            )
        )
        toxic_rate = examples.select(avg(col("toxic").cast("int"))).first()[0]
        if toxic_rate in (None, 0, 1):
            return ToxicityModel()
        model = ToxicityModel(_learn_insult_weights(examples, toxic_rate, batch_size))
        scored = examples.select("toxic", _assessment_column(model).alias("found"))
        calibration_data = scored.select(
            "found.evidence", "found.tokens", "toxic"
        ).toArrow()
    evidence, token_counts, toxic = (
        column.to_numpy() for column in calibration_data.columns
    )
    return replace(
        model,
        calibration=_fit_calibration(_build_features(evidence, token_counts), toxic),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full text of each document. Scoring itself requires no shuffle.

    Returns one row per input row, including duplicates and rows with a null id: ``doc_id``, ``score`` (the toxicity
    probability), ``evidence`` (the sum of the matched clause scores), ``tokens``, ``n_clauses`` and ``worst_clause``
    (the highest-scoring clause, or the first on a tie). Null or empty text scores below 0.5, like any text with no
    matches. Empty input returns no rows.
    """
    return (
        repartition_if_small(select_texts(documents))
        .select("doc_id", _assessment_column(model).alias("found"))
        .select("doc_id", "found.*")
    )


def drop_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    return repartition_if_small(documents).filter(
        _assessment_column(model)["score"] < threshold
    )
