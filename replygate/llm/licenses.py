"""Detect short license notices with typo-tolerant fuzzy matching.

A phrase that allows k edits is split into k + 1 seeds, so any match must contain at least one seed exactly. A single
Aho-Corasick pass finds all seeds, and fuzzy matching runs only in a small window around each hit.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from replygate.llm.staging import select_texts
from replygate.sources.sizing import repartition_if_small

_SCAN_SCHEMA = (
    "doc_id long, n_words long, notices array<struct<"
    "word: long, label: string, phrase: string, edits: int, similarity: double, start: long, stop: long>>"
)
# A word is a sequence of characters other than ASCII control characters, spaces and punctuation.
_WORD_PATTERN = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_WORD_TRANSLATION_TABLE = bytes(
    code if _WORD_PATTERN.match(chr(code)) else ord(" ") for code in range(256)
).lower()


class LicenseNotice(NamedTuple):
    """A phrase, its license label and the maximum edit distance (character insertions, deletions, substitutions)."""

    phrase: str
    label: str
    max_edits: int = 0


# Short notice phrases for common licenses. Phrases that resemble another name or ordinary text require an exact match.
LICENSE_NOTICES = (
    LicenseNotice("affero general public license", "agpl", 2),
    LicenseNotice("all rights reserved", "reserved", 2),
    LicenseNotice("apache license", "apache", 1),
    LicenseNotice("bsd license", "bsd"),
    LicenseNotice("cc by", "cc-by"),
    LicenseNotice("cc by nc", "cc-by-nc"),
    LicenseNotice("cc by nd", "cc-by-nd"),
    LicenseNotice("cc by sa", "cc-by-sa"),
    LicenseNotice("cc0 1.0", "cc0"),
    LicenseNotice("creative commons attribution", "cc-by", 3),
    LicenseNotice("eclipse public license", "epl", 2),
    LicenseNotice("free documentation license", "gfdl", 2),
    LicenseNotice("general public license", "gpl", 2),
    LicenseNotice("into the public domain", "public-domain", 1),
    LicenseNotice("lesser general public license", "lgpl", 2),
    LicenseNotice("mozilla public license", "mpl", 2),
    LicenseNotice("mit license", "mit"),
    LicenseNotice("permission is hereby granted, free of charge", "mit", 4),
    LicenseNotice("redistribution and use in source and binary forms", "bsd", 4),
    LicenseNotice("under the mit license", "mit", 1),
)


def _words(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_TRANSLATION_TABLE).split()


def _join_words(words: list[bytes]) -> str:
    return b" ".join(words).decode()


class _LicenseScanner:
    """Match notices against normalized text: words lower-cased (A-Z only) and joined by single spaces."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self.notices = notices
        self.exact, self.fuzzy = [], []
        self.seeds = ahocorasick.Automaton()
        for notice_idx, (phrase, _, max_edits) in enumerate(notices):
            self.exact.append(
                regex.compile(rf"(?<![^ ]){regex.escape(phrase)}(?![^ ])")
            )
            self.fuzzy.append(
                regex.compile(
                    rf"(?:{regex.escape(phrase)}){{e<={max_edits}}}", regex.BESTMATCH
                )
            )
            for start, stop in pairwise(
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                self.seeds.add_word(
                    phrase[start:stop],
                    [*self.seeds.get(phrase[start:stop], []), (notice_idx, stop)],
                )
        self.seeds.make_automaton()

    def _verify(
        self, text: str, notice_idx: int, offset: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(edits, start, stop)`` for whole-word matches near ``offset``, the phrase start implied by a seed."""
        phrase, _, max_edits = self.notices[notice_idx]
        if offset >= 0 and self.exact[notice_idx].match(text, offset):
            yield 0, offset, offset + len(phrase)
            return
        window = range(
            max(offset - max_edits, 0),
            min(offset + len(phrase) + max_edits, len(text)) + 1,
        )
        starts = [
            start
            for start in window
            if start <= offset + max_edits and (start == 0 or text[start - 1] == " ")
        ]
        stops = [
            stop
            for stop in window
            if stop >= offset + len(phrase) - max_edits
            and text[stop : stop + 1] in ("", " ")
        ]
        for start in starts:
            for stop in stops:
                if match := self.fuzzy[notice_idx].fullmatch(text[start:stop]):
                    yield sum(match.fuzzy_counts), start, stop

    def _matches(self, text: str) -> list[tuple[int, int, int, int]]:
        """Return ``(start, stop, notice_idx, edits)`` for each match.

        Exact matches are always kept. Fuzzy matches are dropped if they overlap a better match of the same notice.
        """
        candidates = {
            (notice_idx, end_idx + 1 - stop)
            for end_idx, entries in self.seeds.iter(text)
            for notice_idx, stop in entries
        }
        verified = {
            (notice_idx, *match)
            for notice_idx, offset in candidates
            for match in self._verify(text, notice_idx, offset)
        }
        matches, covered = [], set()
        for notice_idx, edits, start, stop in sorted(verified):
            positions = {(notice_idx, offset) for offset in range(start, stop)}
            if not edits or covered.isdisjoint(positions):
                matches.append((start, stop, notice_idx, edits))
                covered |= positions
        return sorted(matches)

    def scan(self, raw_text: str) -> tuple[int, list[tuple]]:
        words = _words(raw_text)
        text = _join_words(words)
        results = []
        first_word_idx = 0
        prev_start = 0
        matches = self._matches(text)
        spans = (
            [match.span() for match in _WORD_PATTERN.finditer(raw_text)]
            if matches
            else []
        )
        for start, stop, notice_idx, edits in matches:
            first_word_idx = first_word_idx + text.count(" ", prev_start, start)
            prev_start = start
            phrase, label, _ = self.notices[notice_idx]
            last_word_idx = first_word_idx + text.count(" ", start, stop)
            results.append(
                (
                    first_word_idx,
                    label,
                    phrase,
                    edits,
                    1 - edits / len(phrase),
                    spans[first_word_idx][0],
                    spans[last_word_idx][1],
                )
            )
        return len(words), results


def scan_licenses(
    documents: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Find all whole-word matches within each notice's maximum edit distance, without a shuffle.

    Matching ignores ASCII case and punctuation. Returns one row per input row, including duplicates and null ids:
    ``doc_id``, ``n_words`` and ``notices`` in text order. Each match has ``word`` (the index of its first word),
    ``label``, ``phrase``, ``edits``, ``similarity``, and ``start`` and ``stop`` as character offsets into the text.
    When fuzzy matches of the same phrase overlap, the one with the fewest edits is reported, with ties going to the
    earliest. Null texts are treated as empty. Empty input returns no rows.
    """
    notices = [
        notice._replace(phrase=_join_words(_words(notice.phrase))) for notice in notices
    ]
    if not notices or any(len(notice.phrase) <= notice.max_edits for notice in notices):
        raise ValueError("There must be notices, each longer than its edits.")
    schema = to_arrow_schema(StructType.fromDDL(_SCAN_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _LicenseScanner(notices)
        for batch in filter(len, batches):
            word_counts, matches = zip(
                *[scanner.scan(text.as_py()) for text in batch["text"]]
            )
            yield pa.record_batch(
                [batch["doc_id"], list(word_counts), list(matches)], schema
            )

    return repartition_if_small(select_texts(documents)).mapInArrow(
        scan_batches, _SCAN_SCHEMA
    )
