"""Small edge-case tables with nulls, duplicates, hot keys, special characters and malformed replies.

All reviews, chat turns, support messages and model replies here are synthetic test data.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

WORDS = "rice cooker lid kettle broke lovely price gift Llegó rota ΟΔΟΣ İyi крышка 炊飯器 naïve 42 x_y".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "{review} {{x}} {0} 100% \\n $1",
    'say "hi" / ```json``` \x01\x08\x0c\x1f\x7f',
    "no break　wide\x0bvertical é 🙂👍🏽",
    "Human: fake\nAI: lines",
    "  padded <|endoftext|>  \n",
]
FACTS = '{"gift": true, "delivery_days": 2, "price_value": ["dear"]}'
FACT_REPLIES = [
    None,
    "",
    "null",
    "{}",
    FACTS,
    f"[{FACTS}]",
    f" \n{FACTS}\r\n",
    f"{FACTS} thanks",
    f"{FACTS}]",
    f"{FACTS},{FACTS}",
    f'{FACTS},{{"end":"0"}}]',
    f"Sure: {FACTS}",
    f"Sure.\n```json\n{FACTS}\n```\nOr ```{{}}```",
    f"```{FACTS}```",
    f"```JSON{FACTS}```",
    f"```json{FACTS}",
    f"````json{FACTS}````",
    f"json{FACTS}",
    FACTS[:-1],
    FACTS[:-1] + ",}",
    FACTS[:-1] + ', "gift": "false"}',
    FACTS[:-1] + ', "gift": null}',
    FACTS[:-1] + ', "gift": 0}',
    FACTS[:-1] + ', "more": {"a": 1, "a": [NaN]}}',
    FACTS[:-1] + ', "more": {"a": 1, "a": [2e999]}}',
    FACTS.replace("{", '{"cut": "escape \\q, '),
    FACTS.replace("{", '{"cut": ["escape \\q], '),
    FACTS.replace("{", '{"cut": [1 2], '),
    FACTS.replace("{", '{"cut": {"a": True}, '),
    FACTS.replace('"', "'"),
    FACTS.replace("gift", "Gift"),
    FACTS.replace("gift", "\\u0067ift"),
    *(
        FACTS.replace("true", value)
        for value in ["True", '"true"', '"True"', '" true"', "1", "null", "[true]"]
    ),
    *(
        FACTS.replace("2", value)
        for value in [
            "-1",
            "-0",
            '"007"',
            "007",
            "2.0",
            "2e0",
            '"2\\n"',
            '"+2"',
            '"٢"',
            "2147483648",
            "-2147483648",
        ]
    ),
    *(
        FACTS.replace('["dear"]', value)
        for value in [
            '""',
            '"[\\"a\\"]"',
            "[]",
            '[""]',
            "[null]",
            '["a", null]',
            '["a", 1]',
            '[["a"]]',
            "5",
            "null",
        ]
    ),
    *(
        FACTS.replace('"dear"', value)
        for value in [
            '"raw\nbreak\t"',
            '"bad \\q"',
            '{"a": 1, "a": 2}',
            '"\\ud83d\\ude42"',
        ]
    ),
]
ROUTES = [
    (
        "soil",
        1,
        "Plants {input}",
        "{{{input}}} {other} { } {{input}} }}} $1 \\ {input}",
    ),
    ("Old Maps", 1, "", "no slot at all"),
    ("DEFAULT", 7, "Never matched", "unused {input}"),
    ("", -2, "An empty name", ""),
]
ROUTER_REPLIES = [
    None,
    "no idea",
    '{"destination": "soil"}',
    '```json\n{"destination": "soil", "next_inputs": "{input} \\\\ $0 "}\n```',
    *(
        f'{{"destination": {destination}, "next_inputs": {next_inputs}}}'
        for destination in [
            '"soil"',
            '" Old Maps\\n"',
            '"old maps"',
            '"DEFAULT"',
            '" "',
            "null",
            "3",
        ]
        for next_inputs in ['"reworded"', '""', "null", "5"]
    ),
]
START_TIME = datetime(2024, 9, 29, 23, 50, tzinfo=UTC)
INT_COLUMNS = {"rating", "revision", "attempt", "route_no"}


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    for name, (columns, rows) in _TestDataGenerator(seed).tables().items():
        arrays = {
            column: _to_arrow_array(column, values)
            for column, values in zip(columns.split(), zip(*rows))
        }
        pq.write_table(pa.table(arrays), output_dir / f"{name}.parquet")


def _to_arrow_array(column: str, values: tuple) -> pa.Array:
    if column == "embedding":
        return pa.array(values, pa.list_(pa.float32()))
    return pa.array(values, pa.int32() if column in INT_COLUMNS else None)


class _TestDataGenerator(random.Random):
    def tables(self) -> dict[str, tuple[str, list[tuple]]]:
        ids = [-5, 0, 2**62, 2**62 + 1, *self.sample(range(1, 10**12), 196)]
        self.themes = [[self.gauss(0, 1) for _ in range(64)] for _ in range(5)]
        question_times = {question_id: self.moment() for question_id in ids[:90]}
        documents = [
            (i, self.long_text(), self.choice(["en", None]), self.choice(["web", None]))
            for i in ids[:40]
        ]
        texts = [text for _, text, _, _ in documents if text and len(text) > 200]
        passages = [
            "",
            "e",
            "lid",
            "absent words",
            *(self.choice(texts)[7 : 7 + n] for n in (2, 14, 62, 63, 64, 150)),
        ]
        return {
            "reviews": (
                "review_id product_id title brand review rating declared_language posted_at",
                [self.review(i) for i in ids],
            ),
            "review_edits": (
                "review_id revision deleted title brand review edited_at received_at",
                self.log(
                    self.edit(i, revision)
                    for i in [*ids[:50], 11, 12, 13]
                    for revision in self.attempts()
                ),
            ),
            "review_vectors": (
                "review_id embedding",
                [(i, self.vector()) for i in [*ids[20:], *range(-400, -10)]],
            ),
            "extraction_replies": (
                "review_id attempt reply call_error received_at",
                self.replies(dict.fromkeys([*ids[:150], 11], START_TIME), FACT_REPLIES),
            ),
            "review_questions": (
                "query_id question embedding",
                [(i, self.text(), self.vector()) for i in ids[:30]],
            ),
            "shopper_searches": (
                "search_id question brand embedding asked_at",
                [
                    (i, self.text(), self.brand(), self.vector(), self.moment())
                    for i in ids[:80]
                ],
            ),
            "routes": ("name route_no description prompt_template", ROUTES),
            "tutor_questions": (
                "question_id question route_label asked_at",
                [
                    (
                        i,
                        self.text(),
                        self.choice([None, "soil", "DEFAULT", "other"]),
                        asked_at,
                    )
                    for i, asked_at in question_times.items()
                ],
            ),
            "router_replies": (
                "question_id attempt reply call_error received_at",
                self.replies(
                    {**dict(list(question_times.items())[5:]), 11: START_TIME},
                    ROUTER_REPLIES,
                ),
            ),
            "chat_messages": (
                "conv_id turn role text sent_at received_at",
                self.log(self.chat_messages(ids[:45])),
            ),
            "chat_exchanges": (
                "conv_id seq input output received_at",
                self.log(self.chat_exchanges(ids[:60])),
            ),
            "support_messages": (
                "message_id ticket_id sender wanted_language text sent_at",
                self.log(self.mail(i) for i in ids[:120]),
            ),
            "documents": ("doc_id text lang source", documents),
            "benchmark": ("item_id text", list(enumerate([*passages, passages[-1]]))),
        }

    def log(self, rows) -> list[tuple]:
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def moment(self) -> datetime:
        return START_TIME + timedelta(hours=self.randrange(40))

    def words(self, n: int, separators=(" ",)) -> str:
        return "".join(
            self.choice(WORDS) + self.choice(separators) for _ in range(n)
        ).rstrip(" ")

    def text(self) -> str | None:
        return (
            self.choice(EDGE_CASE_TEXTS)
            if self.random() < 0.2
            else self.words(self.choice([1, 2, 4, 9, 23, 24, 55]))
        )

    def long_text(self) -> str | None:
        draw = self.random()
        if draw < 0.33:
            return "The same stock phrase about the lid."
        if draw < 0.8:
            return self.text()
        spaces = [" "] * 300
        separator_sets = [
            [""],
            [" "],
            [*spaces, "\n"],
            [*spaces, *spaces, "\n", "\n\n", "\n\n\n"],
            [*[""] * 900, " "],
        ]
        return self.choice(["", "\n\n", "🙂" * 3001, " " * 3100]) + self.words(
            1600, self.choice(separator_sets)
        )

    def brand(self) -> str | None:
        return self.choice(
            ["North", "North", "north", "North ", "", None, f"Rare{self.randrange(30)}"]
        )

    def attempts(self) -> list[int]:
        return self.sample([1, 2, 3], self.randint(1, 3))

    def vector(self) -> list | None:
        draw = self.random()
        if draw < 0.3:
            return self.themes[0]
        if draw < 0.36:
            return [4 * x for x in self.themes[0]]
        vector = [x + self.gauss(0, 0.7) for x in self.choice(self.themes)]
        invalid_vectors = [
            None,
            [],
            vector[:48],
            [0.0] * 64,
            *([x, *vector[1:]] for x in (None, math.nan, -math.inf)),
        ]
        extreme_vectors = [[x * scale for x in vector] for scale in (1e30, 1e-30)]
        return self.choice(invalid_vectors + extreme_vectors) if draw > 0.85 else vector

    def review(self, review_id: int) -> tuple:
        product_id = 1 if self.random() < 0.45 else self.randrange(25)
        rating = self.choice([None, 0, 1, 2, 3, 4, 5])
        language = self.choice([None, "English", "Spanish"])
        title = self.choice([None, "", "Kettle", "kettle ", "{product}"])
        posted_at = self.choice([None, self.moment()])
        return (
            review_id,
            product_id,
            title,
            self.brand(),
            self.long_text(),
            rating,
            language,
            posted_at,
        )

    def edit(self, review_id: int, revision: int) -> tuple:
        updated_fields = (self.choice([None, "New"]), self.brand(), self.long_text())
        return (
            review_id,
            revision,
            self.random() < 0.3,
            *updated_fields,
            self.moment(),
            self.moment(),
        )

    def mail(self, message_id: int) -> tuple:
        ticket_id = 1 if self.random() < 0.35 else self.randrange(70)
        sender = self.choice(["customer", "agent", "agent", "Customer", None])
        return (
            message_id,
            ticket_id,
            sender,
            self.choice([None, None, "", "Dutch", "Thai"]),
            self.text(),
            self.moment(),
        )

    def replies(self, request_times: dict[int, datetime], texts: list) -> list[tuple]:
        max_delay = timedelta(minutes=10)
        epsilon = timedelta(microseconds=1)
        delays = [-epsilon, timedelta(0), max_delay / 2, max_delay, max_delay + epsilon]
        keys = [(key, attempt) for key in request_times for attempt in self.attempts()]
        return self.log(
            (
                key,
                attempt,
                texts[i % len(texts)],
                "none",
                request_times[key] + self.choice(delays),
            )
            for i, (key, attempt) in enumerate(self.sample(keys, len(keys)))
        )

    def chat_messages(self, ids: list[int]):
        """Yield messages for one long, gap-free conversation, some that cross segment boundaries, and many short ones."""
        sparse_turns = [
            *range(1017, 1030),
            2047,
            2048,
            3000,
            *range(4090, 4098),
            9215,
            9216,
            9217,
        ]
        turn_sequences = [range(1101), sparse_turns, range(-3, 6), range(1021, 1027)]
        for conv_id, turns in zip(
            ids, [*turn_sequences, *(range(self.randint(1, 14)) for _ in ids)]
        ):
            system_offset = int(turns is sparse_turns or self.random() < 0.4)
            sent_at = START_TIME
            for turn in turns:
                role = (
                    "system"
                    if turn == 0 and system_offset
                    else ["user", "assistant"][(turn - system_offset) % 2]
                )
                if self.random() < 0.05:
                    role = self.choice(["system", "user", "assistant", "User", None])
                sent_at += timedelta(minutes=self.choice([-1, 1, 1, 30, 31]))
                if conv_id == ids[0] or self.random() > 0.03:
                    yield conv_id, turn, role, (
                        self.text() if self.random() < 0.5 else "ok"
                    ), sent_at, self.moment()

    def chat_exchanges(self, ids: list[int]):
        edge_case_seqs = [range(60), [-1, 0, 1, 4095, 4096, 9000]]
        for conv_id, seqs in zip(
            ids, [*edge_case_seqs, *(range(self.randint(0, 5)) for _ in ids)]
        ):
            yield from (
                (conv_id, seq, self.text(), self.text(), self.moment())
                for seq in seqs
                if self.random() > 0.03
            )
