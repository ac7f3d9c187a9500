"""Generate a small random dataset with frequent edge cases. All names and chat text are synthetic."""

import random
from datetime import timedelta
from pathlib import Path

from tests.support.tables import BASE_TIME, write_tables

USERS = [
    "",
    "ann",
    "Ann",
    " ann",
    "é",
    "e\u0301",
    "яна",
    "😀",
    "ｚ",
    "spam",
    *(f"user{n}" for n in range(12)),
]
HOT_PAIR = ("ann", "яна")
WORDS = [
    *(
        "spam",
        "SPAM",
        "spam ",
        "bad",
        "bad word",
        "word",
        "b",
        "x * y",
        "a * c",
        "* *",
        "***",
        "loser",
        "idiot",
    ),
    *(
        "c++",
        "a.b",
        "a\\Eb",
        "a$1",
        "#tag",
        "_",
        "snake_case",
        "a😀b",
        "🔥",
        " - ",
        "\u00a0",
        "",
        " ",
        "\u2003",
    ),
    *("спам", "СПАМ", "café", "cafe\u0301", "la", "𐐨𐐩", "ゆき"),
]
FILLER_TEXTS = [
    *(
        "a b c",
        "x b y",
        "a",
        "x",
        "Spam",
        "CAFÉ",
        "éla",
        "𐐀𐐁",
        "l0.o.5er",
        "IDI0T!",
        "losers",
        "idot",
        "lsoer",
        "7",
    ),
    *("Bad Word", "\u0301", "❤\ufe0f", "*", "|", '"', "\\"),
]
SEPARATORS = [" ", " ", " ", " ", "", "", ", ", "\n", "\r\n", "\t", "-", "\u2003"]
MASS_MAILING_TEXTS = [
    "Win a brand new phone today",
    "WIN a brand-new phone, today!",
    "exactly twenty chars",
    "nineteen characters",
]
BLANK_VALUES = [None, "", " ", "\t\n", "\u2003"]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def text(self) -> str:
        if self.sometimes(0.15):
            return self.pick(MASS_MAILING_TEXTS)
        return "".join(
            self.pick(WORDS + FILLER_TEXTS) + self.pick(SEPARATORS)
            for _ in range(self.random.randrange(7))
        )

    def pair(self) -> tuple[str, str]:
        if self.sometimes(1 / 3):
            return HOT_PAIR
        return self.pick(USERS), "user0" if self.sometimes(0.4) else self.pick(USERS)

    def record(self, source: str, index: int) -> tuple[str, str]:
        receiver, sender = self.pair()
        if source == "message":
            message_id = (
                self.pick(["", "m1", "M1"]) if self.sometimes(0.1) else f"m{index}"
            )
            return receiver, f"{message_id}|{sender}|{receiver}|{self.text()}"
        if source == "block":
            action = self.pick(
                [
                    "UNBLOCK",
                    "unblock",
                    "BLOCK ",
                    "BLOCK|x",
                    "",
                    "BAN",
                    *["BLOCK"] * 7,
                    "block",
                ]
            )
            return receiver, f"{receiver}|{sender}|{action}"
        word = self.pick(WORDS)
        return (
            word,
            f"{word}|{self.pick(['REMOVE', 'Remove', 'ADD ', '', 'b|ADD', *['ADD'] * 10, 'add'])}",
        )

    def logs(self, steps: int) -> dict[str, list[tuple]]:
        logs: dict[str, list[tuple]] = {"message": [], "block": [], "word": []}
        seq = -steps
        for step in range(steps):
            seq += self.random.randrange(1, 6)
            for source, probability in (
                ("message", 0.9),
                ("block", 0.5),
                ("word", 0.2),
            ):
                if self.sometimes(probability):
                    logs[source].append(
                        self.row(logs[source], source, seq, step, step > steps * 0.45)
                    )
        return {
            f"{source}_log": self.random.sample(rows, len(rows))
            for source, rows in logs.items()
        }

    def row(
        self,
        previous_rows: list[tuple],
        source: str,
        seq: int,
        step: int,
        allow_malformed: bool,
    ) -> tuple:
        if previous_rows and self.sometimes(0.08):
            return seq, *self.pick(previous_rows)[1:]
        key, value = self.record(source, step)
        if self.sometimes(0.03):
            value = self.pick(BLANK_VALUES)
        elif allow_malformed and self.sometimes(0.02):
            value = self.pick(
                ["\u00a0", "broken", "one|pipe" if source != "word" else "none"]
            )
        # Timestamps fall on or within a microsecond of window boundaries, and some are far out of order.
        minutes = step // 60 * 30 + (
            self.pick([-3000, -60, -35, -5, 5, 90]) if self.sometimes(0.2) else 0
        )
        sent_at = BASE_TIME + timedelta(
            minutes=minutes, microseconds=self.pick([-1, 0, 0, 0, 1])
        )
        return (
            seq,
            self.pick([None, "", "other", *[key] * 20]),
            value,
            self.random.randrange(3),
            sent_at,
        )

    def outbox(self, make_row, size: int) -> list[tuple]:
        def maybe_corrupt(value):
            if self.sometimes(0.04):
                return None
            return (
                f"{value}|"
                if isinstance(value, str) and self.sometimes(0.04)
                else value
            )

        rows = [(seq, *map(maybe_corrupt, make_row(seq))) for seq in range(size)]
        return rows + self.random.sample(rows, size // 10)

    def votes(self, message_log: list[tuple]) -> list[tuple]:
        seqs = [row[0] for row in message_log[:200]] + [10**9]
        return [
            (
                self.pick(seqs),
                self.pick([None, "one", "two"]),
                self.pick([None, BASE_TIME]),
                self.pick([None, True, False]),
            )
            for _ in range(600)
        ]


def write_edge_case_data(data_dir: Path, seed: int = 1, steps: int = 900) -> str:
    """Write all input tables and return the data directory. One hot pair has a third of the messages and block events."""
    generator = _EdgeCaseGenerator(seed)
    logs = generator.logs(steps)
    return write_tables(
        data_dir,
        **logs,
        message_outbox=generator.outbox(
            lambda seq: (f"o{seq}", *reversed(generator.pair()), generator.text()), 120
        ),
        block_outbox=generator.outbox(
            lambda seq: (*generator.pair(), generator.sometimes(0.6)), 200
        ),
        word_outbox=generator.outbox(
            lambda seq: (generator.pick(WORDS), generator.sometimes(0.7)), 150
        ),
        message_reviews=generator.votes(logs["message_log"]),
    )
