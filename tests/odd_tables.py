"""Generate small tables of edge-case rows. All data, including the corrupted text, is synthetic.

The keys are skewed: one question and one trace each account for about a third of the rows. Timestamps include ties,
arrive out of order, and fall in New York's DST gap on 2025-03-09. Rows are shuffled and written to two files per table.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

IDS = [-13, -5, 0, *range(1, 40), 42, 5_000_000_007]
MODELS = ["alpha", "Beta", "ärger", "o'clock"]
WORDS = [
    "a",
    "B",
    "c",
    "dé",
    "x_1",
    "3.14",
    "ДОМ",
    "ケボ",
    "e\N{COMBINING ACUTE ACCENT}",
    "²",
    'q"',
    "b\\s",
    "🙂",
]
BLANK_TEXTS = [None, "", " \t", "\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}", "?!"]
ERROR_MESSAGES = ["", "503 busy", "QUOTA spent", "PlanQuota"]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[1]",
    '{"question_id": "7"',
    '{"question_id": "7"} x',
    '{"trace_id":"a","trace_id":"b"}',
]
TOPICS = ["pending", "generated", "accepted", "retry", "rejected"]
WRONG_TYPE_VALUES = [
    None,
    "",
    0,
    7,
    1.5,
    1.0,
    False,
    "1",
    ["x"],
    {"question_id": "3"},
    2**40,
]
CSV_FILES = [
    "",
    "only,a,header",
    '\N{ZERO WIDTH NO-BREAK SPACE}a,"open header\r\n1,"two\r\n\r\nlines",,""\r\n"-2", b ,c\\,"say ""a"" B c"',
    'h\n3,a b c,"x\n""y"",\nz",a b c d e f g h i j\n3,a b c,,a b c d e f g h i j\n+4,,,orphan\n',
    'h\n1,a,b,c\n2,stray " quote,b,c\n3,a,b,c\n',
    "h\n1,a,b,c\n\n",
    "h\n2147483648,a,b,c\n",
]


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def mostly(
        self, default: object, alternatives: list, probability: float = 0.85
    ) -> object:
        return (
            default if self.random.random() < probability else self.pick(alternatives)
        )

    def text(self) -> str | None:
        words = self.random.choices(
            WORDS[: self.pick([3, 5, 13])], k=self.pick(range(1, 9))
        )
        return self.mostly(" ".join(words), BLANK_TEXTS)

    def time(self) -> datetime:
        offset = timedelta(
            days=self.pick([0, 0, 0, 1, 5]), minutes=15 * self.pick(range(12))
        )
        return (
            datetime(2025, 3, 9, 1)
            + offset
            + timedelta(microseconds=self.mostly(0, [1, 999, 1_500, -1], 0.6))
        )

    def question(self) -> str:
        return self.mostly("42", [*map(str, IDS[:16]), "007", " 7", "77"], 1 / 3)

    def trace(self) -> str | None:
        return self.mostly(
            "shared", [None, None, "", "É", *(f"trace-{i}" for i in range(14))], 1 / 3
        )

    def count(self) -> int | None:
        return self.mostly(
            self.pick([0, 0, 1, 2, 3]), [None, -1, 4, 2**31 - 1, -(2**31)]
        )

    def score(self) -> float | None:
        return self.mostly(self.pick(range(11)) / 10, [None, float("nan"), -0.5, 7.0])

    def positions(self, count: int) -> list[int]:
        return [*self.random.sample(range(-50, 5_000), count - 1), 10**15]

    def payload(self) -> str | None:
        fields = {
            "question_id": self.question(),
            "trace_id": self.trace(),
            "retry_count": self.count(),
            "ts": self.pick(
                [1741500000.1234564, 1741500000123, 0, -1, 1.7415e9, 253402300800]
            ),
            **{name: self.text() for name in ("question_text", "answer_ref")},
            "answer_llm": self.mostly("a B c", [self.text()], 0.4),
            **{name: self.pick(range(11)) / 10 for name in ("score", "quality_score")},
        }
        fuzzed = {
            name: self.mostly(fields[name], WRONG_TYPE_VALUES, 0.94)
            for name in fields
            if self.random.random() < 0.95
        }
        return self.mostly(
            f" {json.dumps(fuzzed, ensure_ascii=self.pick([True, False]))}\n",
            MALFORMED_PAYLOADS,
            0.92,
        )

    def body(self) -> str | None:
        content = self.mostly(self.text(), [5, " a B\n"])
        choice = {
            "message": {"content": content},
            "finish_reason": self.pick(["stop", "length", 1]),
        }
        usage = {
            name: self.mostly(self.pick(range(9)), ["3", 2.5, 2**31, 2**31 - 1])
            for name in ("prompt_tokens", "completion_tokens")
        }
        return self.mostly(
            json.dumps(
                {"choices": self.mostly([choice, {}], [[], choice]), "usage": usage}
            ),
            MALFORMED_PAYLOADS,
        )

    def messages(self) -> list[dict]:
        return [
            {"msg_offset": offset, "sent_at": self.time(), "payload": self.payload()}
            for offset in self.positions(150)
        ]

    def model_calls(self) -> list[dict]:
        calls = [
            {
                "call_id": call_id,
                "question_id": self.question(),
                "trace_id": self.trace(),
                "retry_count": self.count(),
                "model_name": self.pick(MODELS),
                "started_at": self.time(),
                "duration_ms": self.mostly(
                    self.pick([1, 700, 900_000, 90_000_000]), [None, 0, -4]
                ),
                "error_message": self.mostly(None, ERROR_MESSAGES, 0.55),
                "response_body": self.body(),
            }
            for call_id in self.positions(300)
        ]
        return calls + calls[:30] + calls[:1] * 100

    def generations(self) -> list[dict]:
        return [
            {
                "gen_id": gen_id,
                "question_id": self.mostly(self.question(), [""], 0.97),
                "trace_id": self.trace(),
                "retry_count": self.count(),
                "model_name": self.pick(MODELS),
                "question_text": self.text(),
                "answer_ref": self.text(),
                "answer_llm": self.mostly("a B c", [self.text()], 0.3),
                "ts": self.time(),
            }
            for gen_id in self.positions(200)
        ]

    def corpus(self) -> list[dict]:
        return [
            {
                "id": question_id,
                "class_index": self.pick([1, 1, 2, -1, 99]),
                "question_title": self.mostly(self.text(), BLANK_TEXTS),
                "question_content": self.mostly(self.text(), BLANK_TEXTS, 0.3),
                "best_answer": {20: "a " * 600, 21: "a " * 601}.get(
                    question_id, self.text()
                ),
            }
            for question_id in IDS
        ]

    def tables(self) -> dict[str, list[dict]]:
        answered_ids = ["-5", "0", "2", "3", "5", "8", "21", "007", "77"]
        scores = [
            {
                "question_id": self.mostly(self.question(), [None]),
                "retry_count": self.count(),
                "quality_score": self.score(),
                "created_at": self.mostly(self.time(), [None]),
            }
            for _ in range(80)
        ]
        return {
            "corpus_files": [
                {"file_no": 10 - 3 * i, "csv_text": text}
                for i, text in enumerate(CSV_FILES)
            ],
            "corpus": self.corpus(),
            **{f"{name}_messages": self.messages() for name in TOPICS},
            "model_calls": self.model_calls(),
            "generations": self.generations(),
            "answers": [
                {
                    "question_id": question_id,
                    "question_text": self.text() or "",
                    "answer_llm": self.pick(["a B c", None, self.text()]),
                    "quality_score": self.pick([None, float("nan"), 0.5]),
                    "created_at": self.pick([None, self.time()]),
                }
                for question_id in answered_ids
            ],
            "retry_scores": scores + scores[:20],
            "call_metrics": [
                {
                    "question_id": str(question_id),
                    "llm_latency_ms": self.pick(
                        [0, 5, 5, 70, 3_599_999, 3_600_000, 2**50]
                    ),
                    "llm_retries": self.pick([0, 0, 0, 1, 9]),
                    "created_at": self.pick([None, self.time()]),
                }
                for question_id in ["007", *IDS[::2]]
            ],
        }


def write(folder: Path, seed: int = 1) -> None:
    generator = _TableGenerator(seed)
    for name, rows in generator.tables().items():
        generator.random.shuffle(rows)
        table = pa.Table.from_pylist(rows)
        int32_cols = ("class_index", "retry_count", "llm_retries")
        table = table.cast(
            pa.schema(
                [
                    (f.name, pa.int32() if f.name in int32_cols else f.type)
                    for f in table.schema
                ]
            )
        )
        (folder / f"{name}.parquet").mkdir()
        for i, part in enumerate([table[: len(table) // 2], table[len(table) // 2 :]]):
            pq.write_table(part, folder / f"{name}.parquet" / f"part-{i}.parquet")
