"""Toxicity grammar for clauses: word classes and five transducers over them, composed into one.

A clause's score is the summed weight of the insults and threats that the transducer emits, times its final weight. So
"you idiot" scores higher than "idiot", which scores higher than "not an idiot" and "they called me an idiot".
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from replygate.llm.arrays import sizes_to_offsets, concat_ranges
from replygate.llm.transducers import Arc, Transducer

ALPHABET = range(12)
(
    WORD,
    INSULT,
    INTENSIFIER,
    VIOLENCE,
    INTENT,
    THREAT,
    TARGET,
    NEGATION,
    REPORT,
    OPEN_QUOTE,
    CLOSE_QUOTE,
    STOP,
) = ALPHABET

# The words of each class in English, German, French and Spanish. Training extends the insult lexicon.
WORD_CLASSES = {
    INSULT: "asshole bastard bitch cretin idiot idiots imbecile jerk moron morons "
    "arschloch dummkopf trottel abruti connard crétin imbécile cabrón gilipollas idiota imbécil",
    INTENSIFIER: "absolute complete damn fucking total utter totaler verdammter espèce sale maldito pedazo",
    VIOLENCE: "beat burn destroy hurt kill murder punch shoot stab strangle "
    "erschießen töten umbringen frapper tuer golpear matar matarte",
    INTENT: "going gonna i'll shall should we'll will werde werden allons vais vamos voy",
    TARGET: "you you're your yours yourself dein deine dich dir te toi tu vous eres tú usted",
    NEGATION: "aren't can't don't isn't never nobody not wasn't won't wouldn't "
    "kein keine nicht niemals jamais pas jamás no nunca",
    REPORT: "called claimed quoted reported said says shouted told wrote "
    "nannte sagte schrieb disait dit écrit dijo escribió llamó",
    OPEN_QUOTE: "«",
    CLOSE_QUOTE: "»",
    STOP: ". ! ? ;",
}
# A lexicon entry ending in this wildcard matches words by prefix.
STEM_WILDCARD = "*"

# Number of tokens in the scope of a negation or a statement of intent.
_SCOPE_TOKENS = 3


def _insult_transition(stressed: bool, symbol: int) -> Arc:
    """Upweight an insult that directly follows an intensifier or another insult."""
    return Arc(
        symbol in (INTENSIFIER, INSULT),
        symbol,
        1.5 if stressed and symbol == INSULT else 1.0,
    )


def _threat_transition(reach: int, symbol: int) -> Arc:
    """Map a violent verb to a threat, at full weight only within the scope of a statement of intent."""
    if symbol == VIOLENCE:
        return Arc(reach, THREAT, 1.5 if reach else 0.25)
    return Arc(_SCOPE_TOKENS if symbol == INTENT else max(reach - 1, 0), symbol)


def _target_transition(seen: frozenset, symbol: int) -> Arc:
    return Arc(seen | {symbol} & {TARGET, INSULT}, symbol)


def _target_final_weight(seen: frozenset) -> float:
    """Double the weight of a clause that addresses someone. Downweight untargeted violence, e.g. "kill the process"."""
    return 2.0 if TARGET in seen else 1.0 if INSULT in seen else 0.1


def _negation_transition(reach: int, symbol: int) -> Arc:
    return Arc(
        _SCOPE_TOKENS if symbol == NEGATION else max(reach - 1, 0),
        symbol,
        0.1 if reach else 1.0,
    )


def _reported_speech_transition(speech: str, symbol: int) -> Arc:
    """Downweight tokens that are quoted or follow a reporting verb, since they are someone else's words."""
    next_states = {
        OPEN_QUOTE: "quoted",
        CLOSE_QUOTE: "own",
        REPORT: "quoted" if speech == "quoted" else "reported",
    }
    return Arc(next_states.get(symbol, speech), symbol, 1.0 if speech == "own" else 0.1)


def build_clause_grammar() -> Transducer:
    transducers = [
        Transducer.from_rule(ALPHABET, False, _insult_transition),
        Transducer.from_rule(ALPHABET, 0, _threat_transition),
        Transducer.from_rule(
            ALPHABET, frozenset(), _target_transition, _target_final_weight
        ),
        Transducer.from_rule(ALPHABET, 0, _negation_transition),
        Transducer.from_rule(ALPHABET, "own", _reported_speech_transition),
    ]
    return reduce(Transducer.compose, transducers)


class Tokens(NamedTuple):
    """Each text's lowercased words, quotation marks and stops, as indices into ``words``. Every line ends in a stop."""

    words: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        # Dictionary-encode the whitespace-delimited tokens so that each distinct one is split further only once.
        terminated = pc.binary_join_element_wise(
            pc.replace_substring(texts, "\n", " . "), ".", " "
        )
        raw_tokens = pc.ascii_split_whitespace(terminated)
        encoded = raw_tokens.flatten().dictionary_encode()
        normalized = pc.replace_substring(pc.utf8_lower(encoded.dictionary), "’", "'")
        has_punctuation = pc.invert(pc.utf8_is_alnum(normalized))
        rewritten = normalized.filter(has_punctuation)
        for pattern, replacement in [
            ('^["“„]', "«"),
            ('["“”]', "»"),
            (r"[^\pL\pM\pN'«».!?;]+", " "),
            ("[«».!?;]", r" \0 "),
            ("(^| )'+|'+( |$)", " "),
        ]:
            rewritten = pc.replace_substring_regex(rewritten, pattern, replacement)
        parts = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(
                pc.replace_with_mask(normalized, has_punctuation, rewritten)
            )
        )
        words = parts.flatten().dictionary_encode()
        starts = parts.offsets.to_numpy()
        # A raw token that normalizes to nothing splits into one empty word, so set its size to 0.
        sizes = np.diff(starts) * (
            pc.binary_length(parts.flatten()).to_numpy()[starts[:-1]] > 0
        )

        raw_codes = encoded.indices.to_numpy()
        codes = words.indices.to_numpy()[
            concat_ranges(starts[raw_codes], sizes[raw_codes])
        ]
        return cls(
            words.dictionary,
            codes,
            sizes_to_offsets(sizes[raw_codes])[raw_tokens.offsets.to_numpy()],
        )


class ClauseMatches(NamedTuple):
    """The text index, token range (``start`` inclusive, ``stop`` exclusive) and score of each matched clause."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    score: np.ndarray


def stem_words(words: pa.Array, length: int) -> pa.Array:
    """Return the wildcard lexicon entry for each word's prefix of the given length, or null if the word is shorter."""
    entries = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), STEM_WILDCARD, ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), entries, None)


def _lookup_values(keys: pa.Array, mapping: Mapping[str, float]) -> np.ndarray:
    indices = pc.index_in(keys, pa.array(mapping, keys.type)).fill_null(len(mapping))
    return np.array([*mapping.values(), 0])[indices.to_numpy()]


def match_clauses(
    tokens: Tokens, insults: Mapping[str, float], grammar: Transducer
) -> ClauseMatches:
    """Run the grammar over every clause that contains an insult or a violent verb. All other clauses would score 0."""
    word_to_symbol = {
        word: symbol for symbol, words in WORD_CLASSES.items() for word in words.split()
    }
    symbols = _lookup_values(tokens.words, word_to_symbol).astype(np.uint8)
    weights = _lookup_values(tokens.words, insults)
    for length in {
        len(entry) - 1 for entry in insults if entry.endswith(STEM_WILDCARD)
    }:
        weights = np.maximum(
            weights, _lookup_values(stem_words(tokens.words, length), insults)
        )
    is_learned = (symbols == WORD) & (weights > 0)
    symbols = np.where(is_learned, INSULT, symbols)[tokens.codes]
    weights = np.where(is_learned, weights, 1.0)

    clause_ends = np.concatenate([[-1], np.flatnonzero(symbols == STOP)])
    matched = np.unique(
        np.searchsorted(
            clause_ends, np.flatnonzero((symbols == INSULT) | (symbols == VIOLENCE))
        )
    )
    starts = clause_ends[matched - 1] + 1
    stops = clause_ends[matched]
    scores = []
    for start, stop in zip(starts, stops):
        arcs, final_weight = grammar.path(symbols[start:stop].tolist())
        weighted_arcs = zip(arcs, weights[tokens.codes[start:stop]].tolist())
        scores.append(
            final_weight
            * sum(
                arc.weight * weight
                for arc, weight in weighted_arcs
                if arc.output in (INSULT, THREAT)
            )
        )
    return ClauseMatches(
        np.searchsorted(tokens.bounds, starts, side="right") - 1,
        starts,
        stops,
        np.array(scores),
    )
