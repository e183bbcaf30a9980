"""Two synthetic test datasets: a small hand-computed example and a deliberately corrupted one."""

import random
from datetime import datetime, timedelta

DIRECT = "CONTACTO DIRECTO"
INDIRECT = "CONTACTO INDIRECTO"
NO_CONTACT = "NO CONTACTO"

WORKED_EXAMPLE = {
    "line_status": [
        ("01234567", "987000001.0", " si "),
        ("01234567", "987000002", "NO"),
        ("01234567", "987000003", "SI"),
        ("01234567", "987000004", "SI"),
        ("01234567", "14000000", "SI"),
        ("41000002", "41000002", "SI"),
        ("41000002", "14000000", "SI"),
        ("41000002", "987000006", "SI"),
        ("41000002", "54000007", "NO"),
        ("abc", "987000009", "SI"),
    ],
    "activations": [
        ("1234567", "987000001", "2025-03"),
        ("1234567", "987000004", "2026-01"),
        ("41000002", "54000007", "junk"),
        ("41000002", "11000008", "2020-03"),
    ],
    "blacklist": [("41000002", "987000006", "RECLAMO"), ("41000002", "54000007", None)],
    "attempts": [
        (1, "01234567", "987000001", "PROMESA", "2026-03-01 10:00:00", DIRECT),
        (2, "01234567", "987000001", "MENSAJE", "2026-03-09 09:00:00", INDIRECT),
        (
            3,
            "01234567",
            "987000002",
            "PROMESA",
            "2026-03-10 09:00:00",
            " contacto directo ",
        ),
        (4, "01234567", "987000003", "FAILED", "2026-03-02 08:00:00", NO_CONTACT),
        (5, "01234567", "987000003", "FDS/NE", "2026-03-03 08:00:00", NO_CONTACT),
        (
            6,
            "01234567",
            "987000003",
            "TELEFONO APAGADO",
            "2026-03-04 08:00:00",
            NO_CONTACT,
        ),
        (7, "01234567", "14000000", "FAILED", "2026-03-02 08:00:00", NO_CONTACT),
        (8, "01234567", "14000000", "FAILED", "2026-03-03 08:00:00", NO_CONTACT),
        (9, "41000002", "14000000", "FAILED", "2026-03-04 08:00:00", NO_CONTACT),
        (10, "41000002", "987000005", "BUSY", "2026-03-05 08:00:00", NO_CONTACT),
        (11, "41000002", "987000005", "ENVIADO", "2026-03-06 08:00:00", "SMS"),
    ],
}

_DIRTY_IDS = [
    None,
    "",
    "abc",
    "00000000",
    "-1",
    "1.7e1",
    " 12.9\t",
    "9" * 25,
    "123456789012",
    "41000002",
]
_DIRTY_PHONES = [
    None,
    "",
    "41000002",
    "11456789",
    "9ABCDEFGH",
    '9;"4\n6,89',
    "9\N{TELEPHONE RECEIVER}3456789",
    "1.0",
]
_DETAILS = [
    "FAILED",
    " failed\xa0",
    "FDS/NE",
    "TELEFONO APAGADO",
    "BUSY",
    "PROMESA",
    'a "b",\\\r\nc',
    "",
    None,
]
_OUTCOMES = [
    DIRECT,
    " contacto directo",
    INDIRECT,
    "SMS",
    "sms\t",
    *[NO_CONTACT] * 9,
    "locución",
    "",
    None,
]
# Unparseable timestamps, lookback and backtest boundary values, and times in daylight saving gaps or overlaps.
_DIRTY_TIMESTAMPS = [
    *(None, "", "202511", "04/03/2026", "2026-02-30", "0000-00-00 00:00:00"),
    *(
        "2025-09-10 12:00",
        "2025-09-10 11:59:59.999999",
        "2025-09-17T12:00:00",
        "2026-02",
        "2025-09-01",
    ),
    *("2026-03-08 02:30:00", "2025-11-02 01:30:00.5"),
]


def generate_dirty_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, malformed values and a hot key in about a third of the rows."""
    rng = random.Random(seed)

    def sample_key() -> tuple:
        draw = rng.random()
        if draw < 0.33:
            return rng.choice(["7", "00000007", "7.0"]), rng.choice(
                ["999999999", " 999999999.0"]
            )
        if draw < 0.43:
            return rng.choice(["00000000", None]), f"9{rng.randrange(120):08d}"
        if draw < 0.55:
            return rng.choice(_DIRTY_IDS), rng.choice(_DIRTY_PHONES)
        customer = rng.randrange(1, 50)
        phones = (
            f"9{customer:08d}",
            f"54{customer // 2:06d}",
            f"14{customer // 3:06d}",
            "999999999",
        )
        return f"{customer:08d}", rng.choices(phones, [6, 3, 2, 1])[0]

    def sample_timestamp() -> datetime:
        days_ago = rng.choice([rng.randrange(250), rng.randrange(3)])
        return datetime(2026, 3, 10, 9) - timedelta(
            days=days_ago, minutes=15 * rng.randrange(8)
        )

    def sample_attempt() -> tuple:
        timestamp = (
            rng.choice(_DIRTY_TIMESTAMPS)
            if rng.random() < 0.15
            else str(sample_timestamp())
        )
        return *sample_key(), rng.choice(_DETAILS), timestamp, rng.choice(_OUTCOMES)

    def add_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        return rows

    def add_row_ids(rows: list) -> list:
        return [((1 << 33) + i, *row) for i, row in enumerate(rows)]

    statuses = ["SI", " si ", "NO", "SÍ", "", None]
    months = [
        "2025-03",
        "2025-03-01 00:00:00",
        "2019-11-17",
        "2026-05",
        "2022-02",
        "2025-13",
        None,
    ]
    return {
        "attempts": add_row_ids(
            add_duplicates([sample_attempt() for _ in range(1500)])
        ),
        "attempt_sample": add_row_ids(
            add_duplicates(
                [
                    (
                        *sample_attempt(),
                        rng.choice(["AUTO", None]),
                        rng.choice([None, ""]),
                    )
                    for _ in range(300)
                ]
            )
        ),
        "attempt_feed": add_duplicates(
            [
                (
                    change_id,
                    (1 << 33) + rng.randrange(1450, 1750),
                    *sample_attempt(),
                    sample_timestamp(),
                )
                for change_id in range(400)
            ]
        ),
        "line_status": add_duplicates(
            [(*sample_key(), rng.choice(statuses)) for _ in range(200)]
        ),
        "activations": add_duplicates(
            [(*sample_key(), rng.choice(months)) for _ in range(200)]
        ),
        "blacklist": add_duplicates(
            [
                (*pair, rng.choice(["RECLAMO", "ORDEN", " ", "", None]))
                for pair in (sample_key() for _ in range(60))
                if "999999999" not in (pair[1] or "")
            ]
        ),
        "status_updates": add_duplicates(
            [
                (
                    update_id,
                    *sample_key(),
                    rng.choice(statuses),
                    sample_timestamp() if rng.random() < 0.9 else None,
                )
                for update_id in range(400)
            ]
        ),
    }
