"""Naive reference implementations of the library's logic, used to verify its results."""

import json
import re
import unicodedata
from functools import cache
from itertools import groupby

WHITESPACE_CHARS = "".join(
    filter(str.isspace, map(chr, [*range(0x1C), *range(0x20, 0x3001)]))
)


def words(text: str | None) -> tuple[str, ...]:
    runs = groupby(
        (text or "").lower(),
        lambda char: char == "_" or unicodedata.category(char)[0] in "LN",
    )
    return tuple("".join(run) for is_word, run in runs if is_word)


@cache
def common_words(human: tuple, reply: tuple) -> tuple:
    """Return the longest common subsequence, building one for each pair of prefixes instead of backtracking."""
    prev_row = [()] * (len(reply) + 1)
    for word in human:
        row = [()]
        for reply_word, diagonal, up in zip(reply, prev_row, prev_row[1:]):
            row.append(
                (*diagonal, word) if word == reply_word else max(row[-1], up, key=len)
            )
        prev_row = row
    return prev_row[-1]


def f1_score(human: tuple, reply: tuple) -> float:
    return 2 * len(common_words(human, reply)) / max(len(human) + len(reply), 1)


def score(row: dict) -> float:
    return f1_score(words(row["answer_ref"]), words(row["answer_llm"]))


def asked(row: dict) -> tuple[str, str, str]:
    """Return the question_id, question_text and answer_ref for a corpus row."""
    text = " ".join(row[name] or "" for name in ("question_title", "question_content"))
    return (
        str(row["id"]),
        text.strip(WHITESPACE_CHARS),
        (row["best_answer"] or "").strip(WHITESPACE_CHARS),
    )


def stub_reply(number: int, question: str, answer: str, retry_count: int) -> str:
    selected = [
        word
        for i, word in enumerate(words(answer))
        if (7 * i + number) % 10 < number % 6 + retry_count
    ]
    return " ".join([*selected, *words(question)[:5]][:200])


def document(text: str | None) -> dict | None:
    """Parse the payload into a dict, or return None unless it is a single JSON object without duplicate keys."""

    def reject_duplicate_keys(pairs: list) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        value = json.loads(
            text or "", object_pairs_hook=reject_duplicate_keys, parse_constant=int
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_csv(text: str) -> tuple[list[tuple], str | None]:
    """Return the records before the first malformed one, and its error type (None if all are valid)."""
    field_pattern = re.compile(
        r'(?:"((?:[^"]|"")*)"|((?:[^,"\r\n]|\r(?!\n))*))(,|\r?\n|\Z)'
    )
    body = text.partition("\n")[2]
    pos = 0
    records = []
    while pos < len(body):
        values, delimiter = [], ","
        while delimiter == ",":
            if not (match := field_pattern.match(body, pos)):
                return records, "quoting"
            quoted, unquoted, delimiter = match.groups()
            values.append(
                unquoted or None if quoted is None else quoted.replace('""', '"')
            )
            pos = match.end()
        if len(values) != 4:
            return records, "field_count"
        if (
            not re.fullmatch("[+-]?[0-9]+", values[0] or "")
            or not -(2**31) <= int(values[0]) < 2**31
        ):
            return records, "class_index"
        records.append((int(values[0]), *values[1:]))
    return records, None


def append_to_corpus(corpus: list[dict], files: list[dict]) -> list[dict]:
    parsed = [
        parse_csv(file["csv_text"])
        for file in sorted(files, key=lambda file: file["file_no"])
    ]
    new_records = [
        record for records, error in parsed if not error for record in records
    ]
    columns = ("id", "class_index", "question_title", "question_content", "best_answer")
    first_id = max((row["id"] for row in corpus), default=0) + 1
    return corpus + [
        dict(zip(columns, (row_id, *record)))
        for row_id, record in enumerate(new_records, first_id)
    ]
